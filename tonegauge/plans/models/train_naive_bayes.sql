WITH examples AS ${table_examples}
FROM ${fitted_model}
