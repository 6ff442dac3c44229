SELECT airline, time_bucket(INTERVAL 15 MINUTES, tweet_timestamp) - to_minutes(earlier) AS window_start,
    count(*) AS n_posts, count(*) FILTER (sentiment_computed = -1) AS n_negative,
    avg(sentiment_computed) AS mean_computed
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ${scored_table} WHERE tweet_timestamp IS NOT NULL)
GROUP BY airline, window_start
