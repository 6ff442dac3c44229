WITH hours AS (
    SELECT airline, date_trunc('hour', tweet_timestamp) AS hour_start, count(*) AS n_negative
    FROM ${scored_table}
    WHERE sentiment_computed = -1 AND tweet_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(sum(n_negative) OVER (
    PARTITION BY airline ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
), 0) / 24 AS baseline
FROM hours
QUALIFY n_negative >= 5 AND n_negative >= 4 * baseline
