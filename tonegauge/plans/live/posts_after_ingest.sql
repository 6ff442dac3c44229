-- The stored posts once all submissions are in. seq is null for the original ones and stands in for new ids.
FROM airline_posts
UNION ALL BY NAME
SELECT * REPLACE (sentiment::VARCHAR AS sentiment), seq AS tweet_id FROM ${ingested_posts}
