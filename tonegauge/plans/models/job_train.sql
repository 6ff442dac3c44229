WITH examples AS ${file_examples}
FROM ${fitted_model}
