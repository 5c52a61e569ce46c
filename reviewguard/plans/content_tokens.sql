SELECT review_id, tokens, CAST(len(tokens) AS INTEGER) AS token_count, array_to_string(tokens, ' ') AS tokens_text FROM tokens
