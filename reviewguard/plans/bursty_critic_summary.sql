SELECT critic_name, max(reviewer_reviews_last_7d) AS max_burst_7d, max(reviewer_burst_ratio_7d) AS max_burst_ratio,
  min(review_date) AS first_review, max(review_date) AS last_review, CAST(count(*) AS BIGINT) AS flagged_reviews
FROM mart WHERE is_reviewer_burst_any GROUP BY critic_name
