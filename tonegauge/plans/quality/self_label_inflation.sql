WITH raw_posts AS ${posts_after_ingest},
counted AS (SELECT unnest([if(seq IS NULL, 'labelled', 'ingested'), 'all']) AS source, is_equal FROM ${scored_rows})
SELECT source, count(is_equal) AS n_posts, count(*) FILTER (is_equal = 1) AS n_correct, avg(is_equal) AS accuracy
FROM (VALUES ('labelled'), ('ingested'), ('all')) AS sources (source) LEFT JOIN counted USING (source)
GROUP BY source
