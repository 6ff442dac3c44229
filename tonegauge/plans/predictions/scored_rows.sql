-- The usable rows of raw_posts with their time, tokens, prediction and match flag.
WITH untimed AS ${usable_posts}, texts AS ${with_time}
SELECT *, (sentiment IS NOT DISTINCT FROM sentiment_computed)::INTEGER AS is_equal
FROM ${predicted_texts}
