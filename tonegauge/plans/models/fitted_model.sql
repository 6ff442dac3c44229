-- The model of examples (label, tokens) under the default settings.
WITH variant_examples AS (
    SELECT 0 AS variant, 1048576 AS n_slots, 1::DOUBLE AS smoothing, label, tokens FROM examples
)
SELECT * EXCLUDE (variant, n_slots) FROM ${fitted_variants}
