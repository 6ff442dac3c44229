WITH model AS ${update_model},
tokenized AS (
    SELECT tweet_id, text, tweet_created, sentiment, sentiment_computed AS old_computed, tokens FROM ${scored_table}
)
SELECT tweet_id, text, tweet_created, sentiment, old_computed, sentiment_computed AS new_computed,
    (sentiment IS NOT DISTINCT FROM sentiment_computed)::INTEGER AS is_equal
FROM ${classified}
WHERE old_computed <> sentiment_computed
