WITH file_lines AS (FROM post_csv_lines), split_records AS ${whole_records}
SELECT *, (tweet_id || airline_sentiment || sentiment || airline || text || tweet_created) IS NOT NULL AS is_complete
FROM ${posts_of_fields}
