SELECT tweet_id, airline_sentiment, text
FROM airline_posts
WHERE airline_sentiment IN ('negative', 'neutral', 'positive')
