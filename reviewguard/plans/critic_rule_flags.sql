, global_mean AS (SELECT avg(score_10) AS g FROM mart_cleaned),
per_critic AS (
  SELECT critic_name, CAST(count(review_date) AS BIGINT) AS review_count, min(review_date) AS first_review, max(review_date) AS last_review,
    avg(CASE WHEN review_type_encoded = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS positive_ratio,
    CAST(count(DISTINCT movie_title) AS BIGINT) AS unique_movies, avg(score_10) AS critic_mean_score_10,
    stddev_samp(score_10) AS critic_std_score_10, avg(length(text_cleaned)) AS critic_mean_length
  FROM mart_cleaned GROUP BY critic_name
)
SELECT p.*, abs(p.critic_mean_score_10 - g.g) AS deviation_from_mean,
  CAST(p.last_review - p.first_review AS BIGINT) AS days_active,
  coalesce(p.review_count < 5, false) OR coalesce(p.positive_ratio > 0.95, false) OR coalesce(p.positive_ratio < 0.05, false)
    OR coalesce((p.last_review - p.first_review) < 30, false) AS is_suspicious
FROM per_critic p, global_mean g
