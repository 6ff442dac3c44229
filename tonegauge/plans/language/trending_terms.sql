WITH counts AS (
    SELECT date, term, count(*) AS n_posts, avg(sentiment_computed) AS mean_computed
    FROM (SELECT *, unnest(list_distinct(tokens)) AS term FROM ${scored_table} WHERE date IS NOT NULL)
    GROUP BY ALL
), grown AS (
    SELECT today.*, coalesce(yesterday.n_posts, 0) AS n_previous, (today.n_posts + 1) / (n_previous + 1) AS growth
    FROM counts AS today
    LEFT JOIN counts AS yesterday ON yesterday.term = today.term AND yesterday.date::DATE = today.date::DATE - 1
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY growth DESC, term)::INTEGER AS position,
    term, n_posts, n_previous, growth, mean_computed
FROM grown
WHERE n_posts >= 5 AND growth > 1
QUALIFY position <= 10
