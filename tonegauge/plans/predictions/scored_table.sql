-- The clean posts with their time, tokens, prediction and match flag.
WITH raw_posts AS (FROM airline_posts)
FROM ${scored_rows}
