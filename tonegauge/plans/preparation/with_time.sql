-- The rows of untimed, with tweet_timestamp, date and hour.
WITH matched AS (
    SELECT *, regexp_extract(
        tweet_created,
        '^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})(?:[^0-9]|$)',
        ['month', 'day', 'year', 'hour', 'minute']
    ) AS fields
    FROM untimed
), parsed AS (
    SELECT * EXCLUDE (fields), CASE WHEN try_cast(fields.hour AS INTEGER) < 24 THEN try_strptime(
        CASE
            WHEN length(fields.year) = 2 THEN if(fields.year >= '69', '19', '20') || fields.year
            WHEN fields.year >= '1900' THEN fields.year
        END || '-' || fields.month || '-' || fields.day || ' ' || fields.hour || ':' || fields.minute,
        '%Y-%m-%d %H:%M'
    ) END AS tweet_timestamp
    FROM matched
)
SELECT *, strftime(tweet_timestamp, '%Y-%m-%d') AS date, hour(tweet_timestamp)::INTEGER AS hour
FROM parsed
