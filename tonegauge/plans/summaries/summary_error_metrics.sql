SELECT date, count(*)::INTEGER AS n_hours, round(avg(abs_difference), 6) AS mean_abs_error,
    round(sqrt(avg(squared_difference)), 6) AS rms_error,
    round(avg(average_sentiment_computed - average_sentiment), 6) + 0 AS bias,
    first(hour ORDER BY abs_difference DESC, hour) AS worst_hour
FROM ${hourly_summary}
WHERE date IS NOT NULL AND average_sentiment IS NOT NULL
GROUP BY date
