WITH stamped AS (
    SELECT seq, (SELECT coalesce(max(tweet_timestamp), TIMESTAMP '2000-01-01') FROM ${parse_event_time})
        + to_minutes(2 * row_number() OVER (ORDER BY seq)) AS tweet_timestamp
    FROM (SELECT DISTINCT seq FROM submissions WHERE text IS NOT NULL)
)
SELECT *, strftime(tweet_timestamp, '%-m/%-d/%y %H:%M') AS tweet_created FROM stamped
