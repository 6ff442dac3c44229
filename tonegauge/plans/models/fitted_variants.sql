-- A model for each variant of variant_examples (variant, n_slots, smoothing, label, tokens).
WITH terms AS (SELECT * EXCLUDE (tokens), unnest(tokens) AS term FROM variant_examples),
counts AS (
    SELECT variant, label, (murmur % n_slots)::INTEGER AS slot, count(*) AS tf
    FROM terms JOIN ${term_slots} USING (term)
    GROUP BY ALL
), totals AS (
    SELECT variant, n_slots, smoothing, label, count(*) AS n_docs, sum(len(tokens))::BIGINT AS n_tokens
    FROM variant_examples
    GROUP BY ALL
), classes AS (
    SELECT *, ln((n_docs + smoothing) / sum(n_docs + smoothing) OVER (PARTITION BY variant)) AS log_prior
    FROM totals
)
SELECT variant, n_slots, label, slot, tf, ln((tf + smoothing) / (n_tokens + n_slots * smoothing)) AS log_prob,
    n_docs, n_tokens, log_prior, ln(smoothing / (n_tokens + n_slots * smoothing)) AS log_unseen
FROM counts JOIN classes USING (variant, label)
