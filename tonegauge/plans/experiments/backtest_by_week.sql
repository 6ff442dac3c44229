WITH variant_rows AS (SELECT date_trunc('week', posted_at)::DATE AS variant, label, tokens FROM ${table_examples}),
variant_examples AS (
    SELECT weeks.variant, 1048576 AS n_slots, 1::DOUBLE AS smoothing, label, tokens
    FROM (SELECT DISTINCT variant FROM variant_rows) AS weeks
    JOIN variant_rows AS earlier ON earlier.variant < weeks.variant
)
SELECT strftime(variant, '%Y-%m-%d') AS week_start, n_train, n_test, n_correct, accuracy
FROM (SELECT variant, count(*) AS n_train FROM variant_examples GROUP BY ALL) JOIN ${tested_variants} USING (variant)
