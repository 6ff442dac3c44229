SELECT sentiment, sentiment_computed, count(*) AS n_posts,
    n_posts / sum(n_posts) OVER (PARTITION BY sentiment) AS share
FROM ${scored_table}
GROUP BY sentiment, sentiment_computed
