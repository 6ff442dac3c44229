WITH places AS (
    SELECT date, airline, count(*) AS n_posts, sum(sentiment_computed) / count(*) AS mean_computed,
        rank() OVER (PARTITION BY date ORDER BY mean_computed DESC)::INTEGER AS place
    FROM ${scored_table}
    WHERE date IS NOT NULL
    GROUP BY date, airline
)
SELECT today.*, yesterday.place - today.place AS places_gained
FROM places AS today
LEFT JOIN places AS yesterday ON yesterday.airline = today.airline AND yesterday.date::DATE = today.date::DATE - 1
