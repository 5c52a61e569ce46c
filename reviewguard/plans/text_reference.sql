-- Text cleaning written for DuckDB.  Lower-casing comes first here, which
-- gives the same text because expansions are lower case.  Text is cut into
-- word groups (word characters joined by single apostrophes) and runs of other
-- characters with one constant expression; a group equal to a lexicon
-- contraction is replaced by its expansion.
contraction_map AS (
  SELECT map_from_entries(coalesce(list(struct_pack(k := term, v := replacement)), [])) AS m
  FROM (SELECT DISTINCT term, replacement FROM lexicon
        WHERE lang = 'en' AND kind = 'contraction' AND replacement IS NOT NULL)
),
to_clean AS (
  SELECT review_id,
    lower(regexp_replace(
      regexp_replace(coalesce(review_text, ''), '<[^>]*>', ' ', 'g'),
      '(https?://|www\.)[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*', ' ', 'g')) AS t
  FROM staged
),
expanded AS (
  SELECT c.review_id,
    array_to_string(list_transform(
      regexp_extract_all(c.t, '[\pL\pN_]+(?:[''’][\pL\pN_]+)*|[^\pL\pN_]+', 0),
      lambda seg: coalesce(r.m[seg], seg)), '') AS t
  FROM to_clean c CROSS JOIN contraction_map r
),
cleaned AS (
  SELECT review_id,
    trim(regexp_replace(
      regexp_replace(
        regexp_replace(t, '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]', '', 'g'),
        '\p{Nd}+', ' ', 'g'),
      '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS text_cleaned
  FROM expanded
),
mart_cleaned AS (
  SELECT m.*, c.text_cleaned FROM mart m JOIN cleaned c USING (review_id)
),
scored_rows AS (
  SELECT * FROM mart_cleaned WHERE score_10 IS NOT NULL AND text_cleaned <> ''
),
stop_terms AS (
  SELECT term FROM lexicon WHERE lang = 'en' AND kind = 'stopword'
  UNION SELECT unnest(['film', 'films', 'movie', 'movies', 'scene', 'scenes'])
),
lemma_terms AS (
  SELECT DISTINCT term, replacement FROM lexicon WHERE lang = 'en' AND kind = 'lemma' AND replacement IS NOT NULL
),
token_pos AS (
  SELECT c.review_id, u.pos, u.tok
  FROM cleaned c, LATERAL (SELECT unnest(string_split(c.text_cleaned, ' ')) AS tok, generate_subscripts(string_split(c.text_cleaned, ' '), 1) AS pos) u
  WHERE regexp_full_match(u.tok, '\pL{2,}') AND u.tok NOT IN (SELECT term FROM stop_terms)
),
tokens AS (
  SELECT c.review_id,
    coalesce(list(coalesce(l.replacement, t.tok) ORDER BY t.pos) FILTER (WHERE t.tok IS NOT NULL), []) AS tokens
  FROM cleaned c LEFT JOIN token_pos t USING (review_id) LEFT JOIN lemma_terms l ON l.term = t.tok
  GROUP BY c.review_id
)
