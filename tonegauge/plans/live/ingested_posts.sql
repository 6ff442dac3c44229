-- The posts that the submissions become, without their generated ids.
SELECT seq, ['negative', 'neutral', 'positive'][polarity + 2] AS airline_sentiment, polarity AS sentiment,
    'American' AS airline, text, tweet_created
FROM ${answered_requests} JOIN ${assign_event_time} USING (seq)
