SELECT CAST(t.threshold AS INTEGER) AS threshold,
  CAST(count(m.review_id) AS BIGINT) AS reviews_flagged,
  round(100.0 * count(m.review_id) / (SELECT count(*) FROM mart), 2)::DOUBLE AS pct_of_reviews,
  CAST(count(DISTINCT m.critic_name) AS BIGINT) AS critics_flagged
FROM (SELECT unnest([5, 8, 10, 15, 20, 30]) AS threshold) t
LEFT JOIN mart m ON m.reviewer_reviews_last_7d > t.threshold
GROUP BY t.threshold
