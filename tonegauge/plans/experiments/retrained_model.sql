-- The model of base_examples and of the rows of tokenized that model classifies confidently.
WITH examples AS (
    SELECT label, tokens FROM base_examples
    UNION ALL SELECT winner, tokens FROM ${classified} WHERE round(confidence, 9) >= 0.9
)
FROM ${fitted_model}
