-- The examples of the delivered training files.
WITH file_lines AS (FROM training_csv_lines),
raw_training AS (
    SELECT fields[1] AS post_id, fields[2] AS sentiment, fields[3] AS posted_at, fields[4] AS author, fields[5] AS text
    FROM ${whole_records}
)
FROM ${with_label} WHERE len(tokens) > 0
