SELECT count(*) AS n_posts, count(*) FILTER (is_equal = 1) AS n_correct, avg(is_equal) AS accuracy
FROM ${scored_table}
