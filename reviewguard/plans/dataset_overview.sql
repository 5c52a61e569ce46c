SELECT CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT critic_name) AS BIGINT) AS critics,
  CAST(count(DISTINCT movie_id) AS BIGINT) AS films, min(review_date) AS first_date, max(review_date) AS last_date
FROM mart
