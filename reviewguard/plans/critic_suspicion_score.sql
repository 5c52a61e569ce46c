, suspicion AS (
  SELECT m.critic_name, CAST(count(*) AS BIGINT) AS review_count, avg(m.review_type_encoded) AS positive_ratio,
    stddev_samp(m.score_10) AS critic_std_score_10,
    CAST(count(*) FILTER (WHERE b.is_reviewer_burst_7d) AS BIGINT) AS burst_count,
    avg(m.days_since_release) AS avg_days_since_release
  FROM mart m LEFT JOIN burst b USING (review_id) GROUP BY m.critic_name
),
suspicion_scored AS (
  SELECT *, 1 + 9 * (0.30 * least(greatest(burst_count / 5.0, 0), 1)
    + 0.15 * least(greatest((review_count - 10) / 100.0, 0), 1)
    + 0.25 * 2 * abs(positive_ratio - 0.5)
    + 0.20 * (1 - CASE WHEN critic_std_score_10 IS NULL THEN NULL ELSE least(greatest(critic_std_score_10 / 2.5, 0), 1) END)
    + 0.10 * CASE WHEN avg_days_since_release IS NULL THEN NULL ELSE least(greatest((7 - avg_days_since_release) / 7.0, 0), 1) END) AS suspicious_score
  FROM suspicion
)
SELECT critic_name, review_count, positive_ratio, critic_std_score_10, burst_count, avg_days_since_release, suspicious_score FROM suspicion_scored
