WITH bucketed AS (SELECT {airline: airline} AS bucket, * FROM ${scored_table}),
mix AS (
    SELECT airline, count(*) FILTER (sentiment_computed = -1) AS n_negative,
        count(*) FILTER (sentiment_computed = 0) AS n_neutral,
        count(*) FILTER (sentiment_computed = 1) AS n_positive, avg(is_equal) AS accuracy
    FROM bucketed
    GROUP BY airline
)
SELECT airline, count AS n_posts, n_negative, n_neutral, n_positive, average_sentiment,
    average_sentiment_computed, abs_difference, squared_difference, accuracy
FROM ${compared} JOIN mix USING (airline)
