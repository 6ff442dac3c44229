WITH texts AS (SELECT row_number() OVER () AS row_no, text FROM airline_posts),
occurrences AS (SELECT row_no, unnest(words) AS word FROM ${with_words}),
entries AS (SELECT list_name, word, count(*) AS n_lines FROM stop_words GROUP BY ALL)
SELECT list_name, word, n_lines, count(row_no) AS n_occurrences, count(DISTINCT row_no) AS n_posts
FROM entries LEFT JOIN occurrences USING (word)
GROUP BY ALL
