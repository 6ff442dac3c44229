SELECT date, count(*) AS n_posts, count(*) FILTER (is_equal = 1) AS n_correct, avg(is_equal) AS accuracy,
    sum(n_correct) OVER so_far / sum(n_posts) OVER so_far AS running_accuracy
FROM ${scored_table}
GROUP BY date
WINDOW so_far AS (ORDER BY date NULLS FIRST)
