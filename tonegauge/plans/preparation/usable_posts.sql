-- The rows of raw_posts that are complete and have a known label, with sentiment as an integer.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(sentiment, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN try_cast(split_part(sentiment, '.', 1) AS INTEGER)
    END AS sentiment
)
FROM raw_posts
WHERE airline_sentiment IN ('negative', 'neutral', 'positive')
    AND tweet_id IS NOT NULL AND sentiment <> '' AND airline <> '' AND text <> '' AND tweet_created <> ''
