WITH cases AS (
    SELECT airline, text, sentiment, round(margin, 6) AS margin, count(*) AS n_posts
    FROM ${scored_table}
    WHERE sentiment IN (-1, 1) AND sentiment = -sentiment_computed AND margin IS NOT NULL
    GROUP BY ALL
)
SELECT airline, row_number() OVER (PARTITION BY airline ORDER BY abs(margin) DESC, text)::INTEGER AS position,
    text, sentiment, margin, n_posts
FROM cases
QUALIFY position <= 10
