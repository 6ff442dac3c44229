WITH tagged AS (
    SELECT tweet_timestamp, sentiment_computed,
        unnest(list_distinct(regexp_extract_all(lower(text), '#[a-z0-9_]+'))) AS hashtag
    FROM ${scored_table}
    WHERE tweet_timestamp IS NOT NULL
), starts AS (
    SELECT hashtag, tweet_timestamp AS first_at
    FROM (SELECT DISTINCT hashtag, tweet_timestamp FROM tagged)
    QUALIFY (first_at - lag(first_at) OVER (PARTITION BY hashtag ORDER BY first_at) > INTERVAL 30 MINUTES) IS NOT FALSE
)
SELECT tagged.hashtag, first_at, max(tweet_timestamp) AS last_at, count(*) AS n_posts,
    avg(sentiment_computed) AS mean_computed
FROM tagged ASOF JOIN starts ON starts.hashtag = tagged.hashtag AND first_at <= tweet_timestamp
GROUP BY ALL
HAVING n_posts >= 2
