-- The rows of records with the fields of their record, unquoted; empty fields are null.
SELECT *, list_transform(
    regexp_extract_all(',' || record, '(?s),("(?:[^"\\]|\\.?)*"?|[^,]*)', 1),
    lambda field: nullif(if(
        starts_with(field, '"'),
        regexp_replace(regexp_extract(field, '(?s)^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g'),
        field
    ), '')
) AS fields
FROM records
