SELECT review_id, critic_name, review_date,
  count(*) OVER critic AS prior_reviews,
  avg(review_type_encoded) OVER critic AS prior_positive_ratio,
  avg(score_10) OVER critic AS prior_mean_score_10,
  stddev_samp(score_10) OVER critic AS prior_std_score_10,
  CASE WHEN publisher_name IS NOT NULL THEN avg(score_10) OVER outlet END AS publisher_prior_mean_score_10,
  (score_10 - avg(score_10) OVER critic) / greatest(coalesce(stddev_samp(score_10) OVER critic, 0.5), 0.5) AS z_score_critic
FROM staged
WHERE review_date IS NOT NULL
WINDOW
  critic AS (PARTITION BY critic_name ORDER BY review_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
  outlet AS (PARTITION BY publisher_name ORDER BY review_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
