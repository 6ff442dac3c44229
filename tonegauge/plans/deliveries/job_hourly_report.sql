WITH raw_posts AS ${csv_scan}, bucketed AS (SELECT {date: date, hour: hour} AS bucket, * FROM ${scored_rows})
SELECT *, (SELECT avg(is_equal) FROM bucketed) AS accuracy FROM ${compared}
