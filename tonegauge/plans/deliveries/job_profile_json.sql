WITH raw_posts AS ${csv_scan}, bucketed AS (SELECT {hour: hour} AS bucket, * FROM ${scored_rows})
SELECT * EXCLUDE (count), '{' || concat_ws(',',
    '"hour":' || hour,
    '"average_sentiment":' || average_sentiment,
    '"average_sentiment_computed":' || average_sentiment_computed,
    '"abs_difference":' || abs_difference,
    '"squared_difference":' || squared_difference
) || '}' AS json
FROM ${compared}
