WITH untimed AS (FROM airline_posts)
SELECT airline, CASE
        WHEN coalesce(airline_sentiment, '') NOT IN ('negative', 'neutral', 'positive') THEN 'unknown_label'
        WHEN (tweet_id IS NULL OR '' IN (sentiment, airline, text, tweet_created)) IS NOT FALSE THEN 'incomplete'
        WHEN NOT regexp_full_match(sentiment, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            OR try_cast(split_part(sentiment, '.', 1) AS INTEGER) IS NULL THEN 'kept_no_polarity'
        WHEN tweet_timestamp IS NULL THEN 'kept_no_time'
        ELSE 'kept'
    END AS outcome, count(*) AS n_posts
FROM ${with_time}
GROUP BY ALL
