WITH texts AS (FROM ${csv_scan_multiline} WHERE is_complete)
SELECT tweet_id, airline_sentiment, sentiment_computed AS sentiment, airline, text, tweet_created
FROM ${predicted_texts}
