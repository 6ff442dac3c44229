WITH posts AS (
    SELECT tweet_id, text, sentiment, sentiment_computed AS general, tokens
    FROM ${scored_table}
    WHERE sentiment IN (-1, 0, 1)
), examples AS (SELECT 2 * sentiment + 2 AS label, tokens FROM posts WHERE tweet_id % 5 <> 0 AND len(tokens) > 0),
model AS ${fitted_model},
tokenized AS (FROM posts WHERE tweet_id % 5 = 0)
SELECT tweet_id, text, sentiment, general AS sentiment_computed, winner // 2 - 1 AS sentiment_domain
FROM ${classified}
