WITH records AS (
    SELECT file_id, raw_line AS record FROM post_csv_lines WHERE line_no > 1 AND NOT regexp_full_match(raw_line, ' *')
), split_records AS ${record_fields}
FROM ${posts_of_fields}
