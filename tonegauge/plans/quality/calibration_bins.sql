SELECT least(round(confidence * 1e9)::BIGINT // 100000000, 9)::INTEGER AS bin, count(*) AS n_posts,
    avg(confidence) AS mean_confidence, avg(is_equal) AS accuracy
FROM ${scored_table}
GROUP BY bin
