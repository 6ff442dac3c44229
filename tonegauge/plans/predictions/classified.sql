-- The rows of tokenized with scores, winner, confidence, margin and sentiment_computed under model.
WITH variant_models AS (SELECT 0 AS variant, 1048576 AS n_slots, * FROM model),
variant_rows AS (SELECT 0 AS variant, * FROM tokenized)
SELECT * EXCLUDE (variant) FROM ${classified_variants}
