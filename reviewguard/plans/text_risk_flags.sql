, lang_texts AS (
  SELECT 'en' AS lang, review_id, review_text AS text FROM staged
  UNION ALL SELECT 'pl', NULL, review FROM foreign_reviews WHERE review IS NOT NULL
),
split_words AS (
  SELECT lang, review_id,
    list_filter(regexp_split_to_array(lower(text), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '') AS w
  FROM lang_texts
),
lex_sets AS (
  SELECT lang, coalesce(list(term) FILTER (WHERE kind = 'positive'), []) AS pos FROM lexicon GROUP BY lang
),
feats AS (
  SELECT w.lang, w.review_id, len(w.w) AS n,
    CASE WHEN len(w.w) = 0 THEN 0.0 ELSE len(list_distinct(w.w))::DOUBLE / len(w.w) END AS div,
    CASE WHEN len(w.w) = 0 THEN 0.0 ELSE len(list_filter(w.w, lambda x: list_contains(coalesce(l.pos, []), x)))::DOUBLE / len(w.w) END AS pos
  FROM split_words w LEFT JOIN lex_sets l USING (lang)
)
SELECT lang, review_id, div < 0.3 AS low_diversity, pos > 0.15 AS extreme_positive, n < 50 AS very_short,
  list_filter([CASE WHEN div < 0.3 THEN 'low_diversity' END, CASE WHEN pos > 0.15 THEN 'extreme_positive' END,
               CASE WHEN n < 50 THEN 'very_short' END], lambda x: x IS NOT NULL) AS risks
FROM feats
