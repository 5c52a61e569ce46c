SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE regexp_matches(s.review_text, '(?s)<.*>')) AS BIGINT) AS rows_with_html,
  CAST(count(*) FILTER (WHERE regexp_matches(s.review_text, '(https?://|www\.)[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) AS BIGINT) AS rows_with_url,
  avg(length(s.review_text)) AS length_mean,
  median(length(s.review_text))::DOUBLE AS length_median,
  CAST(min(length(s.review_text)) AS INTEGER) AS length_min,
  CAST(max(length(s.review_text)) AS INTEGER) AS length_max,
  CAST(count(*) FILTER (WHERE c.text_cleaned = '') AS BIGINT) AS rows_emptied
FROM staged s JOIN cleaned c USING (review_id)
