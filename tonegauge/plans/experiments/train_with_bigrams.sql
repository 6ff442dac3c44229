WITH numbered_examples AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ${table_examples}),
tried AS (
    SELECT row_no, post_id, label, 1048576 AS n_slots, 1::DOUBLE AS smoothing, unnest(['words', 'pairs']) AS variant,
        unnest([tokens, tokens || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])])
            AS tokens
    FROM numbered_examples
), variant_examples AS (FROM tried WHERE post_id % 5 <> 0),
variant_rows AS (FROM tried WHERE post_id % 5 = 0),
variant_models AS ${fitted_variants}
SELECT post_id, label, max(winner) FILTER (variant = 'words') AS class_words_only,
    max(winner) FILTER (variant = 'pairs') AS class_with_pairs
FROM ${classified_variants}
GROUP BY row_no, post_id, label
