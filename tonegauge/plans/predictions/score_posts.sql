SELECT tweet_id, airline_sentiment, sentiment, airline, text, tweet_created, sentiment_computed, is_equal
FROM ${scored_table}
