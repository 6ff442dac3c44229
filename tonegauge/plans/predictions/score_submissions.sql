WITH model AS ${train_naive_bayes},
texts AS (
    SELECT DISTINCT seq, text, (SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'custom') AS custom
    FROM submissions
    WHERE text IS NOT NULL
), tokenized AS (
    SELECT seq, list_filter(words, lambda word: NOT list_contains(custom, word)) AS tokens FROM ${with_words}
)
SELECT seq, sentiment_computed AS polarity, ['negative', 'neutral', 'positive'][polarity + 2] AS polarity_name
FROM ${classified}
