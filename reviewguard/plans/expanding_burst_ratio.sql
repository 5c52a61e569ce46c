, to_date_counts AS (
  SELECT a.review_id, count(*) AS to_date
  FROM flagged a JOIN flagged b ON a.critic_name = b.critic_name AND NOT b.is_backfill_batch AND b.review_date <= a.review_date
  WHERE NOT a.is_backfill_batch GROUP BY a.review_id
)
SELECT b.review_id, b.reviewer_reviews_last_7d AS reviews_last_7d, CAST(t.to_date AS BIGINT) AS reviews_to_date,
  b.reviewer_reviews_last_7d::DOUBLE / t.to_date AS expanding_burst_ratio
FROM burst b JOIN to_date_counts t USING (review_id) WHERE NOT b.is_backfill_batch
