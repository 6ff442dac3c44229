WITH trained AS (WITH terms AS (SELECT unnest(tokens) AS term FROM ${table_examples}) FROM ${term_slots}),
terms AS (SELECT date, unnest(list_append(tokens, NULL)) AS term FROM ${scored_table})
SELECT date, count(term) AS n_tokens,
    count(term) FILTER (term NOT IN (SELECT term FROM trained)) AS n_unknown,
    count(term) FILTER (slot NOT IN (SELECT slot FROM trained)) AS n_unseen,
    n_unknown / nullif(n_tokens, 0) AS unknown_rate
FROM terms LEFT JOIN ${term_slots} USING (term)
GROUP BY date
