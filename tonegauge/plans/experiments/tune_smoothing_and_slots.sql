WITH choices AS (
    SELECT place AS variant, [0.01, 0.1, 1][place % 3 + 1]::DOUBLE AS smoothing,
        [4096, 65536, 1048576][place // 3 + 1] AS n_slots
    FROM range(9) AS places (place)
), tried AS (
    FROM (SELECT *, unnest(range(9)) AS variant FROM ${table_examples}) JOIN choices USING (variant)
), variant_examples AS (FROM tried WHERE post_id % 5 <> 0),
variant_rows AS (FROM tried WHERE post_id % 5 = 0)
SELECT smoothing, n_slots, coalesce(n_test, 0) AS n_test, coalesce(n_correct, 0) AS n_correct, accuracy,
    row_number() OVER (ORDER BY n_correct DESC, n_slots, smoothing DESC) = 1 AS is_best
FROM choices LEFT JOIN ${tested_variants} USING (variant)
