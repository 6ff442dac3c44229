SELECT post_id, label, array_to_string(tokens, ' ') AS tokens, len(tokens)::INTEGER AS n_tokens
FROM ${table_examples}
