WITH texts AS (FROM airline_posts WHERE text IS NOT NULL)
SELECT tweet_id, text, coalesce(array_to_string(tokens, ' '), '') AS tokens, len(tokens)::INTEGER AS n_tokens
FROM ${with_tokens}
