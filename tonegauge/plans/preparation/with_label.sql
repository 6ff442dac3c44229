-- The rows of raw_training that are complete and have an integer class, with label, words and tokens.
WITH texts AS (
    SELECT *, try_cast(sentiment AS INTEGER) AS label
    FROM raw_training
    WHERE post_id IS NOT NULL AND posted_at IS NOT NULL AND author <> '' AND text <> ''
        AND regexp_full_match(sentiment, ' *[+-]?[0-9]+ *') AND label IS NOT NULL
)
FROM ${with_tokens}
