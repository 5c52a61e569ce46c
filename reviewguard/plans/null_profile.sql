, unpivoted AS (
  UNPIVOT (SELECT * REPLACE (CAST(review_date AS VARCHAR) AS review_date) FROM (SELECT COLUMNS(*)::VARCHAR FROM mart))
  ON COLUMNS(*) INTO NAME item VALUE v
),
total AS (SELECT count(*) AS n FROM mart),
null_counts AS (
  SELECT item, n - count(*) AS nulls FROM unpivoted, total GROUP BY item, n
)
SELECT 'missing_pct' AS kind, item, round(100.0 * nulls / (SELECT n FROM total), 1)::DOUBLE AS value FROM null_counts WHERE nulls > 0
UNION ALL SELECT 'usable_rows', 'sentiment', count(review_type_encoded)::DOUBLE FROM mart
UNION ALL SELECT 'usable_rows', 'score', count(score_10)::DOUBLE FROM mart
UNION ALL SELECT 'usable_rows', 'detector', count(*) FILTER (WHERE score_10 IS NOT NULL AND critic_std_score_10 IS NOT NULL)::DOUBLE FROM mart
