WITH complaints AS (
    SELECT airline, tokens, count(*) OVER () AS n_all, count(*) OVER (PARTITION BY airline) AS n_of_airline
    FROM ${scored_table}
    WHERE sentiment_computed = -1
), counts AS (
    SELECT airline, term, n_all, n_of_airline, count(*) AS n_posts
    FROM (SELECT *, unnest(list_distinct(tokens)) AS term FROM complaints)
    GROUP BY ALL
), excesses AS (
    SELECT *, (2000000 * (n_posts * n_all - n_of_airline * sum(n_posts) OVER (PARTITION BY term)) + n_all)
        // (2 * n_all) / 1000000 AS excess
    FROM counts
)
SELECT airline, row_number() OVER (PARTITION BY airline ORDER BY excess DESC, term)::INTEGER AS position,
    term, n_posts, excess
FROM excesses
WHERE excess > 0
QUALIFY position <= 10
