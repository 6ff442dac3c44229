SELECT airline_sentiment,
    CASE sentiment WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral' WHEN 1 THEN 'positive' END AS polarity_name,
    count(*) AS n_posts, airline_sentiment IS NOT DISTINCT FROM polarity_name AS agrees
FROM ${clean_posts}
GROUP BY ALL
