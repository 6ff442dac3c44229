WITH posts AS (SELECT *, date_trunc('hour', tweet_timestamp) AS own_hour FROM ${scored_table}),
hours AS (SELECT DISTINCT airline, own_hour AS hour_start FROM posts)
SELECT airline, hour_start, count(*) FILTER (own_hour = hour_start) AS n_posts, count(*) AS n_posts_24h,
    avg(sentiment) AS mean_sentiment_24h, avg(sentiment_computed) AS mean_computed_24h
FROM hours JOIN posts USING (airline)
WHERE own_hour BETWEEN hour_start - INTERVAL 23 HOURS AND hour_start
GROUP BY airline, hour_start
