WITH examples AS (SELECT label, tokens FROM ${table_examples} UNION ALL SELECT label, tokens FROM ${file_examples})
FROM ${fitted_model}
