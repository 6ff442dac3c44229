WITH raw_posts AS ${csv_scan}
SELECT file_id, count(is_equal) AS n_stored, n_rows - n_stored AS n_rejected,
    count(*) FILTER (is_equal = 1) AS n_correct
FROM (SELECT file_id, count(*) AS n_rows FROM raw_posts GROUP BY ALL) LEFT JOIN ${scored_rows} USING (file_id)
GROUP BY file_id, n_rows
