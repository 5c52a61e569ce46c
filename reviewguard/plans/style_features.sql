, parts AS (
  SELECT c.review_id, c.text_cleaned AS c, s.review_text,
    CASE WHEN c.text_cleaned = '' THEN 0 ELSE len(string_split(c.text_cleaned, ' ')) END AS n_words,
    t.tokens
  FROM cleaned c JOIN staged s USING (review_id) JOIN tokens t USING (review_id)
)
SELECT review_id, CAST(length(c) AS INTEGER) AS text_length, CAST(n_words AS INTEGER) AS word_count,
  CAST(length(review_text) - length(regexp_replace(review_text, '[.!?]', '', 'g')) + 1 AS INTEGER) AS sentence_count,
  length(c)::DOUBLE / CASE WHEN n_words = 0 THEN 1 ELSE n_words END AS avg_word_length,
  CAST(len(list_distinct(tokens)) AS INTEGER) AS unique_word_count,
  len(list_distinct(tokens))::DOUBLE / CASE WHEN len(tokens) = 0 THEN 1 ELSE len(tokens) END AS lexical_diversity
FROM parts
