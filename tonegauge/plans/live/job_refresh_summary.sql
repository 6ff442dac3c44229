WITH raw_posts AS ${posts_after_ingest}, bucketed AS (SELECT {date: date, hour: hour} AS bucket, * FROM ${scored_rows})
FROM ${compared}
