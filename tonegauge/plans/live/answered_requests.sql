-- One row per request, with its text as stored and its polarity, which is null without a text.
WITH texts AS (SELECT DISTINCT seq, received_at, replace(text, ',', '.') AS text FROM submissions)
SELECT seq, received_at, text, if(text IS NULL, NULL, sentiment_computed) AS polarity FROM ${predicted_texts}
