WITH posts AS ${scored_table}
SELECT polarity, count(*) FILTER (sentiment = polarity) AS n_actual,
    count(*) FILTER (sentiment_computed = polarity) AS n_predicted,
    count(*) FILTER (sentiment = polarity AND sentiment_computed = polarity) AS n_correct,
    n_correct / nullif(n_predicted, 0) AS precision, n_correct / nullif(n_actual, 0) AS recall,
    2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1
FROM (VALUES (-1), (0), (1)) AS polarities (polarity)
LEFT JOIN posts ON polarity IN (sentiment, sentiment_computed)
GROUP BY polarity
