-- The rows of variant_rows (variant, tokens) with their class scores under variant_models and what follows.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS case_no, * FROM variant_rows),
terms AS (SELECT case_no, variant, unnest(list_append(tokens, NULL)) AS term FROM numbered),
classes AS (SELECT DISTINCT variant, n_slots, label, log_prior, log_unseen FROM variant_models),
occurrences AS (
    SELECT *, murmur % n_slots AS slot
    FROM terms JOIN classes USING (variant) LEFT JOIN (SELECT term, murmur FROM ${term_slots}) USING (term)
), class_scores AS (
    SELECT case_no, label, log_prior + fsum(if(term IS NULL, 0, coalesce(log_prob, log_unseen))) AS score
    FROM occurrences LEFT JOIN (SELECT variant, label, slot, log_prob FROM variant_models) USING (variant, label, slot)
    GROUP BY case_no, label, log_prior
), verdicts AS (
    SELECT case_no, list({label: label, score: score}) AS scores,
        min(label) FILTER (score >= best - 1e-9) AS winner, 1 / sum(exp(score - best)) AS confidence,
        max(score) FILTER (label = 4) - max(score) FILTER (label = 0) AS margin
    FROM (SELECT *, max(score) OVER (PARTITION BY case_no) AS best FROM class_scores)
    GROUP BY case_no
)
SELECT * EXCLUDE (case_no), CASE winner WHEN 0 THEN -1 WHEN 4 THEN 1 ELSE 0 END AS sentiment_computed
FROM numbered LEFT JOIN verdicts USING (case_no)
