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
),
film_rows AS (
  SELECT m.movie_title, m.critic_name, coalesce(s.suspicious_score >= 7, false) AS susp
  FROM mart m LEFT JOIN suspicion_scored s USING (critic_name) WHERE m.movie_title IS NOT NULL
),
film_susp AS (
  SELECT movie_title, CAST(count(*) FILTER (WHERE susp) AS BIGINT) AS suspicious_reviews, CAST(count(*) AS BIGINT) AS total_reviews,
    count(*) FILTER (WHERE susp)::DOUBLE / count(*) AS suspicious_ratio,
    CAST(count(DISTINCT critic_name) FILTER (WHERE susp) AS BIGINT) AS suspicious_reviewers
  FROM film_rows GROUP BY movie_title HAVING count(*) >= 10
),
film_studios AS (
  SELECT f.movie_title, p.production_company, f.suspicious_reviews, f.total_reviews, f.suspicious_ratio, f.suspicious_reviewers
  FROM film_susp f JOIN (SELECT DISTINCT movie_title, production_company FROM movies) p USING (movie_title)
)
SELECT production_company, CAST(sum(suspicious_reviews) AS BIGINT) AS suspicious_reviews, CAST(sum(total_reviews) AS BIGINT) AS total_reviews, avg(suspicious_ratio) AS suspicious_ratio, CAST(count(DISTINCT movie_title) AS BIGINT) AS movies FROM film_studios GROUP BY production_company
