WITH terms AS (SELECT unnest(tokens) AS term FROM ${table_examples}),
counts AS (SELECT slot, term, count(*) AS tf FROM terms JOIN ${term_slots} USING (term) GROUP BY ALL),
slots AS (SELECT count(*) AS n_terms, sum(tf) AS total, max(tf) AS largest FROM counts GROUP BY slot)
SELECT n_terms, count(*) AS n_slots, sum(total)::BIGINT AS n_occurrences, sum(total - largest)::BIGINT AS n_shadowed
FROM slots
GROUP BY ALL
