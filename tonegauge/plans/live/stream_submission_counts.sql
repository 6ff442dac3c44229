SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
    count(*) FILTER (text IS NULL) AS n_rejected, count(*) FILTER (polarity = -1) AS n_negative,
    count(*) FILTER (polarity = 0) AS n_neutral, count(*) FILTER (polarity = 1) AS n_positive
FROM ${answered_requests}
GROUP BY hour_start
