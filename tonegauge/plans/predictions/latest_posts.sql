SELECT row_number() OVER (ORDER BY tweet_timestamp DESC, tweet_id DESC, airline, text)::INTEGER AS position,
    tweet_id, tweet_timestamp, airline, text, sentiment_computed
FROM ${scored_table}
WHERE tweet_timestamp IS NOT NULL
QUALIFY position <= 10
