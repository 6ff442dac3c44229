-- The examples of the training table, with all their columns.
WITH raw_training AS (FROM training_posts)
FROM ${with_label} WHERE len(tokens) > 0
