WITH raw_posts AS (FROM airline_posts UNION ALL BY NAME FROM ${csv_scan}),
bucketed AS (SELECT {date: date, hour: hour} AS bucket, * FROM ${scored_rows}),
added AS (SELECT date, hour, count(file_id) AS n_added FROM bucketed GROUP BY ALL)
SELECT summary.*, n_added, CASE n_added WHEN count THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END AS outcome
FROM ${compared} AS summary
JOIN added ON added.date IS NOT DISTINCT FROM summary.date AND added.hour IS NOT DISTINCT FROM summary.hour
