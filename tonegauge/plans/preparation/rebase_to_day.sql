WITH untimed AS (FROM airline_posts)
SELECT tweet_id, airline_sentiment, sentiment, airline, text,
    DATE '2024-05-31' + tweet_timestamp::TIME AS tweet_created
FROM ${with_time}
