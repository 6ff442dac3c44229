WITH bucketed AS (SELECT {date: date, hour: hour} AS bucket, * FROM ${scored_table})
FROM ${compared}
