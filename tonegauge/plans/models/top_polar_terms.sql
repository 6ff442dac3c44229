WITH terms AS (SELECT label, unnest(tokens) AS term FROM ${table_examples} WHERE label IN (0, 4)),
counts AS (
    SELECT slot, term, count_if(label = 0) AS negative, count_if(label = 4) AS positive
    FROM terms JOIN ${term_slots} USING (term)
    GROUP BY ALL
), slots AS (
    SELECT slot, first(term ORDER BY negative + positive DESC, term) AS term, sum(negative)::BIGINT AS tf_negative,
        sum(positive)::BIGINT AS tf_positive, (tf_positive + 1) / (tf_negative + 1) AS ratio
    FROM counts
    GROUP BY slot
)
FROM (
    SELECT 'positive' AS side, row_number() OVER (ORDER BY ratio DESC, slot)::INTEGER AS position, * FROM slots
    UNION ALL
    SELECT 'negative', row_number() OVER (ORDER BY ratio, slot)::INTEGER, * FROM slots
)
WHERE position <= 50
