-- The records of file_lines after the headers, allowing quoted line breaks, with their fields.
WITH contents AS (
    SELECT file_id, string_agg(raw_line || chr(10), '' ORDER BY line_no) AS content
    FROM file_lines
    WHERE line_no > 1
    GROUP BY file_id
), records AS (
    SELECT file_id, unnest(regexp_extract_all(
        content, replace('(?s)(FIELD(?:,FIELD)*)\n', 'FIELD', '(?:"(?:[^"\\]|\\.)*"|[^,\n]*)'), 1
    )) AS record
    FROM contents
)
FROM ${record_fields} WHERE NOT regexp_full_match(record, ' *')
