, lang_texts AS (
  SELECT 'en' AS lang, review_id, review_text AS text FROM staged
  UNION ALL SELECT 'pl', NULL, review FROM foreign_reviews WHERE review IS NOT NULL
),
split_words AS (
  SELECT lang, review_id, text,
    list_filter(regexp_split_to_array(lower(text), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '') AS w
  FROM lang_texts
),
lex_sets AS (
  SELECT lang,
    coalesce(list(term) FILTER (WHERE kind = 'positive'), []) AS pos,
    coalesce(list(term) FILTER (WHERE kind = 'negative'), []) AS neg
  FROM lexicon GROUP BY lang
)
SELECT w.lang, w.review_id, CAST(len(w.w) AS INTEGER) AS word_count,
  CASE WHEN len(w.w) = 0 THEN 0.0 ELSE len(list_distinct(w.w))::DOUBLE / len(w.w) END AS lexical_diversity,
  CASE WHEN len(w.w) = 0 THEN 0.0 ELSE list_sum(list_transform(w.w, lambda x: length(x)))::DOUBLE / len(w.w) END AS avg_word_length,
  CAST(length(w.text) - length(regexp_replace(w.text, '[.!?]', '', 'g')) AS INTEGER) AS sentence_count,
  CASE WHEN len(w.w) = 0 THEN 0.0 ELSE len(list_filter(w.w, lambda x: list_contains(coalesce(l.pos, []), x)))::DOUBLE / len(w.w) END AS positive_ratio,
  CASE WHEN len(w.w) = 0 THEN 0.0 ELSE len(list_filter(w.w, lambda x: list_contains(coalesce(l.neg, []), x)))::DOUBLE / len(w.w) END AS negative_ratio,
  (CASE WHEN len(w.w) = 0 THEN 0.0 ELSE len(list_filter(w.w, lambda x: list_contains(coalesce(l.pos, []), x)))::DOUBLE / len(w.w) END)
  - (CASE WHEN len(w.w) = 0 THEN 0.0 ELSE len(list_filter(w.w, lambda x: list_contains(coalesce(l.neg, []), x)))::DOUBLE / len(w.w) END) AS sentiment_diff
FROM split_words w LEFT JOIN lex_sets l USING (lang)
