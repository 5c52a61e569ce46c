, word_lists AS (
  SELECT review_id, CASE WHEN text_cleaned = '' THEN [] ELSE string_split(text_cleaned, ' ') END AS w FROM cleaned
)
SELECT review_id, CAST(len(w) AS INTEGER) AS word_count,
  CASE WHEN len(w) = 0 THEN 0.0 ELSE list_sum(list_transform(w, lambda x: length(x)))::DOUBLE / len(w) END AS avg_word_length,
  CASE WHEN len(w) = 0 THEN 0.0 ELSE len(list_distinct(w))::DOUBLE / len(w) END AS lexical_diversity
FROM word_lists
