WITH model AS MATERIALIZED (SELECT *, (dense_rank() OVER (ORDER BY label) - 1)::INTEGER AS position FROM ${train_naive_bayes}),
entries AS (
    SELECT label, slot, position, log_prior AS pi, log_prob AS theta, 1::BIGINT AS n_slots FROM model
    UNION ALL
    SELECT label, NULL, position, min(log_prior), min(log_unseen), 1048576 - count(*) FROM model GROUP BY label, position
)
SELECT * REPLACE (label::DOUBLE AS label), 'org.apache.spark.mllib.classification.NaiveBayesModel' AS model_class,
    '2.0' AS version, 1048576 AS num_features, (SELECT max(position) + 1 FROM model) AS num_classes,
    'multinomial' AS model_type
FROM entries
