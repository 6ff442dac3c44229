-- The scored rows of bucketed, grouped by their struct column bucket. Means are worked in hundredths.
WITH hundredths AS (
    SELECT bucket, count(*) AS count,
        sign(sum(sentiment)) * ((200 * abs(sum(sentiment)) + count(sentiment)) // (2 * count(sentiment))) AS labelled,
        sign(sum(sentiment_computed)) * ((200 * abs(sum(sentiment_computed)) + count(*)) // (2 * count(*))) AS computed
    FROM bucketed
    GROUP BY bucket
)
SELECT unnest(bucket), count, labelled / 100 AS average_sentiment, computed / 100 AS average_sentiment_computed,
    abs(labelled - computed) / 100 AS abs_difference,
    (((labelled - computed) * (labelled - computed) + 50) // 100) / 100 AS squared_difference
FROM hundredths
