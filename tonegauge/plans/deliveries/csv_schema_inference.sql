WITH file_lines AS (FROM post_csv_lines),
cells AS (SELECT file_id, unnest(range(1, 7)) AS position, unnest(fields[:6]) AS cell FROM ${whole_records}),
records AS (SELECT file_id, raw_line AS record FROM post_csv_lines WHERE line_no = 1),
headers AS (SELECT file_id, unnest(range(1, 7)) AS position, unnest(fields[:6]) AS column_name FROM ${record_fields}),
counts AS (
    SELECT file_id, position, column_name, count(cell) AS n_values,
        count(*) FILTER (NOT regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_non_numeric,
        count(try_cast(cell AS INTEGER)) FILTER (NOT contains(cell, '.')) AS n_int,
        count(try_cast(cell AS BIGINT)) FILTER (NOT contains(cell, '.')) AS n_bigint
    FROM headers LEFT JOIN cells USING (file_id, position)
    GROUP BY ALL
)
SELECT file_id, position::INTEGER AS position, column_name, CASE
        WHEN n_values = 0 OR n_non_numeric > 0 THEN 'string'
        WHEN n_int = n_values THEN 'int'
        WHEN n_bigint = n_values THEN 'bigint'
        ELSE 'double'
    END AS inferred_type, n_values, n_non_numeric
FROM counts
