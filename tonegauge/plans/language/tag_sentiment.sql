SELECT tag, count(*) AS n_posts, count(*) FILTER (sentiment_computed = -1) AS n_negative,
    avg(sentiment) AS mean_sentiment, avg(sentiment_computed) AS mean_computed
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(text), '[@#][a-z0-9_]+'))) AS tag FROM ${scored_table})
GROUP BY tag
