SELECT tweet_created, tweet_timestamp IS NOT NULL AS is_valid, count(*) AS n_posts
FROM ${parse_event_time}
GROUP BY ALL
