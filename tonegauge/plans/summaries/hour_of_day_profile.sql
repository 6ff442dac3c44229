WITH bucketed AS (SELECT {hour: hour} AS bucket, * FROM ${scored_table})
SELECT * EXCLUDE (count) FROM ${compared}
