WITH RECURSIVE posts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, airline, scores FROM ${scored_table}),
likelihoods AS MATERIALIZED (
    SELECT row_no, airline, label, log_prior,
        exp(score - log_prior - max(score - log_prior) OVER (PARTITION BY row_no)) AS likelihood
    FROM (SELECT row_no, airline, unnest(scores, recursive := true) FROM posts)
    JOIN (SELECT DISTINCT label, log_prior FROM ${train_naive_bayes}) USING (label)
), shares AS (
    SELECT 0 AS iteration, airline, label, exp(log_prior) AS share, count(*) AS n_posts FROM likelihoods GROUP BY ALL
    UNION ALL
    SELECT iteration + 1, airline, label, avg(weight), n_posts
    FROM (
        SELECT *, share * likelihood / sum(share * likelihood) OVER (PARTITION BY row_no) AS weight
        FROM shares JOIN likelihoods USING (airline, label)
        WHERE iteration < 10
    )
    GROUP BY ALL
)
SELECT airline, label, round(share, 6) AS share, n_posts FROM shares WHERE iteration = 10
