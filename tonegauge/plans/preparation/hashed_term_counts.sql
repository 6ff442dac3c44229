WITH texts AS (SELECT row_number() OVER () AS row_no, * FROM airline_posts),
terms AS MATERIALIZED (SELECT row_no, tweet_id, unnest(tokens) AS term FROM ${with_tokens})
SELECT tweet_id, slot, count(*) AS tf
FROM terms JOIN ${term_slots} USING (term)
GROUP BY row_no, tweet_id, slot
