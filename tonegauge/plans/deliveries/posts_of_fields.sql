-- The rows of split_records as posts.
SELECT file_id, if(regexp_full_match(fields[1], '[+-]?[0-9]+'), try_cast(fields[1] AS BIGINT), NULL) AS tweet_id,
    fields[2] AS airline_sentiment, fields[3] AS sentiment, fields[4] AS airline, fields[5] AS text,
    fields[6] AS tweet_created
FROM split_records
