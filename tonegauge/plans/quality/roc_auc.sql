-- The Mann-Whitney statistic, from mid-ranks.
WITH ranked AS (
    SELECT sentiment,
        rank() OVER (ORDER BY round(margin, 6)) + (count(*) OVER (PARTITION BY round(margin, 6)) - 1) / 2 AS mid_rank
    FROM ${scored_table}
    WHERE sentiment IN (-1, 1) AND margin IS NOT NULL
)
SELECT count(*) FILTER (sentiment = 1) AS n_positive, count(*) FILTER (sentiment = -1) AS n_negative,
    (sum(mid_rank) FILTER (sentiment = 1) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
