-- The rows of texts, classified by the model of the training table.
WITH model AS ${train_naive_bayes}, tokenized AS ${with_tokens}
FROM ${classified}
