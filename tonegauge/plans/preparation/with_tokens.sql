-- The rows of texts, with their words and, without the default stop words, their tokens.
SELECT * EXCLUDE (stop_list), list_filter(words, lambda word: NOT list_contains(stop_list, word)) AS tokens
FROM (
    SELECT *, (SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'default') AS stop_list
    FROM ${with_words}
)
