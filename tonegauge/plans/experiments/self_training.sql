WITH base_examples AS ${table_examples},
variant_rows AS (SELECT sentiment, tokens, unnest(range(5)) AS variant FROM ${scored_table}),
model_0 AS ${train_naive_bayes},
texts AS (SELECT DISTINCT seq, text FROM submissions),
tokenized AS (FROM ${with_tokens} WHERE len(tokens) > 0),
model_1 AS (WITH model AS (FROM model_0) FROM ${retrained_model}),
model_2 AS (WITH model AS (FROM model_1) FROM ${retrained_model}),
model_3 AS (WITH model AS (FROM model_2) FROM ${retrained_model}),
model_4 AS (WITH model AS (FROM model_3) FROM ${retrained_model}),
variant_models AS (
    SELECT 1048576 AS n_slots, * FROM (
        SELECT 0 AS variant, * FROM model_0 UNION ALL SELECT 1, * FROM model_1 UNION ALL SELECT 2, * FROM model_2
        UNION ALL SELECT 3, * FROM model_3 UNION ALL SELECT 4, * FROM model_4
    )
), added AS (
    SELECT variant, sum(n_docs) - (SELECT count(*) FROM base_examples) AS n_added,
        sum(if(label = 4, n_docs, 0)) - (SELECT count(*) FROM base_examples WHERE label = 4) AS n_added_positive
    FROM (SELECT DISTINCT variant, label, n_docs FROM variant_models)
    GROUP BY variant
)
SELECT variant::INTEGER AS iteration, n_added::BIGINT AS n_added, n_added_positive::BIGINT AS n_added_positive,
    count(*) FILTER (sentiment = sentiment_computed) AS n_correct,
    n_correct / nullif(count(sentiment_computed), 0) AS accuracy
FROM added LEFT JOIN ${classified_variants} USING (variant)
GROUP BY variant, n_added, n_added_positive
