WITH untimed AS (SELECT tweet_id, tweet_created FROM airline_posts)
FROM ${with_time}
