SELECT tweet_id, text, sentiment_computed, confidence, margin FROM ${scored_table}
