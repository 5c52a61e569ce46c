, stating_rows AS (
  SELECT split,
    coalesce(regexp_matches(review_text, '[0-9]+[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(/|out of)[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[0-9]+')
      OR regexp_matches(review_text, '(^|[^\pL\pN_])[0-9]{1,3}[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*%'), false) AS stating
  FROM scored_rows
),
fold_names AS (SELECT unnest(['train', 'holdout', 'all']) AS split)
SELECT f.split,
  CAST((SELECT count(*) FROM stating_rows s WHERE f.split = 'all' OR s.split = f.split) AS BIGINT) AS reviews,
  CAST((SELECT count(*) FROM stating_rows s WHERE (f.split = 'all' OR s.split = f.split) AND s.stating) AS BIGINT) AS stating,
  (SELECT count(*) FILTER (WHERE s.stating)::DOUBLE / nullif(count(*), 0) FROM stating_rows s WHERE f.split = 'all' OR s.split = f.split) AS share
FROM fold_names f
