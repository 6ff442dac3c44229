WITH by_line AS ${csv_scan}, by_record AS ${csv_scan_multiline},
counted AS (
    SELECT file_id, 1 AS line FROM post_csv_lines
    UNION ALL BY NAME SELECT file_id, 1 AS line_record FROM by_line
    UNION ALL BY NAME SELECT file_id, 1 AS record FROM by_record
    UNION ALL BY NAME (WITH raw_posts AS (FROM by_line) SELECT file_id, 1 AS line_clean FROM ${usable_posts})
    UNION ALL BY NAME (WITH raw_posts AS (FROM by_record) SELECT file_id, 1 AS clean FROM ${usable_posts})
)
SELECT file_id, count(line) AS n_lines, count(line_record) AS n_line_records, count(record) AS n_records,
    count(line_clean) AS n_line_clean, count(clean) AS n_clean, n_clean - n_line_clean AS n_lost
FROM counted
GROUP BY file_id
