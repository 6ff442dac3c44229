WITH lists AS (
    SELECT row_number() OVER (ORDER BY list_name) AS variant, list_name, list(word) AS stop_list
    FROM stop_words
    GROUP BY list_name
    UNION ALL SELECT 0, NULL, []
), raw_training AS (FROM training_posts),
tried AS (
    SELECT variant, 1048576 AS n_slots, 1::DOUBLE AS smoothing, post_id, label,
        list_filter(words, lambda word: NOT list_contains(stop_list, word)) AS tokens
    FROM (SELECT *, unnest((SELECT list(variant) FROM lists)) AS variant FROM ${with_label}) JOIN lists USING (variant)
), variant_examples AS (FROM tried WHERE post_id % 5 <> 0 AND len(tokens) > 0),
variant_rows AS (FROM tried WHERE post_id % 5 = 0)
SELECT list_name, (SELECT count(*) FROM variant_examples WHERE variant_examples.variant = lists.variant) AS n_train,
    coalesce(n_test, 0) AS n_test, coalesce(n_correct, 0) AS n_correct, accuracy
FROM lists LEFT JOIN ${tested_variants} USING (variant)
