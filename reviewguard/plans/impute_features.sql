, medians AS (
  SELECT median(reviewer_reviews_last_7d::DOUBLE) AS a, median(reviewer_burst_ratio_7d) AS b, median(days_since_release::DOUBLE) AS c,
    median(z_score_critic) AS d, median(consensus_diff) AS e, median(publisher_z_score) AS f FROM mart
)
SELECT review_id, coalesce(reviewer_reviews_last_7d::DOUBLE, a) AS reviewer_reviews_last_7d,
  coalesce(reviewer_burst_ratio_7d, b) AS reviewer_burst_ratio_7d, coalesce(days_since_release::DOUBLE, c) AS days_since_release,
  coalesce(z_score_critic, d) AS z_score_critic, coalesce(consensus_diff, e) AS consensus_diff,
  coalesce(publisher_z_score, f) AS publisher_z_score,
  CAST(coalesce(is_reviewer_burst_any::INTEGER, 0) AS INTEGER) AS is_reviewer_burst_any,
  CAST(coalesce(is_early_review::INTEGER, 0) AS INTEGER) AS is_early_review
FROM mart, medians
