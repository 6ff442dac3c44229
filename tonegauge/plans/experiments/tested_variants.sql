-- For each variant of variant_rows, how it fares under the model of its variant_examples.
WITH variant_models AS ${fitted_variants}
SELECT variant, count(*) AS n_test, count(*) FILTER (winner = label) AS n_correct,
    if(count(winner) > 0, n_correct / n_test, NULL) AS accuracy
FROM ${classified_variants}
GROUP BY variant
