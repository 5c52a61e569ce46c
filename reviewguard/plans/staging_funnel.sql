, funnel AS (
  SELECT 1 AS step, 'raw_rows' AS stage, (SELECT count(*) FROM critic_reviews) AS rows
  UNION ALL SELECT 2, 'after_top_critic_filter', (SELECT count(*) FROM critic_reviews WHERE coalesce(top_critic, false) AND review_content IS NOT NULL AND trim(review_content, ' ') <> '')
  UNION ALL SELECT 3, 'after_attribution_filter', (SELECT count(*) FROM eligible)
  UNION ALL SELECT 4, 'after_deduplication', (SELECT count(*) FROM staged)
)
SELECT CAST(step AS INTEGER) AS step, stage, CAST(rows AS BIGINT) AS rows,
  CAST(coalesce(lag(rows) OVER (ORDER BY step) - rows, 0) AS BIGINT) AS removed
FROM funnel
