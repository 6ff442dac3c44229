WITH folded AS (SELECT (post_id % 5 + 5) % 5 AS fold, label, tokens FROM ${table_examples}),
variant_rows AS (SELECT fold AS variant, label, tokens FROM folded),
variant_examples AS (
    SELECT variant, 1048576 AS n_slots, 1::DOUBLE AS smoothing, label, tokens
    FROM (SELECT *, unnest(range(5)) AS variant FROM folded)
    WHERE fold <> variant
)
SELECT variant::INTEGER AS fold, (SELECT count(*) FROM folded) - coalesce(n_test, 0) AS n_train,
    coalesce(n_test, 0) AS n_test, coalesce(n_correct, 0) AS n_correct, accuracy
FROM range(5) AS folds (variant) LEFT JOIN ${tested_variants} USING (variant)
