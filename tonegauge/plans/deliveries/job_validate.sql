WITH texts AS (FROM ${csv_scan_multiline} WHERE is_complete),
evaluated AS (
    SELECT if(regexp_full_match(sentiment, ' *[+-]?[0-9]+(\.[0-9]+)? *'), try_cast(sentiment AS DOUBLE), NULL)
            AS actual,
        sentiment_computed::DOUBLE AS predicted, replace(text, chr(10), '') AS text
    FROM ${predicted_texts}
)
SELECT *, (20000 * count(*) FILTER (actual = predicted) OVER () + count(*) OVER ()) // (2 * count(*) OVER ()) / 100
    AS accuracy_percent
FROM evaluated
