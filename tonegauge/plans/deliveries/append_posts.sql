SELECT * EXCLUDE (is_complete) FROM ${csv_scan_multiline}
UNION ALL BY NAME
FROM airline_posts
