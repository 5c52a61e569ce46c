SELECT * FROM (
  SELECT 'before_release' AS kind, review_id, movie_title, review_date, original_release_date, days_since_release
  FROM enriched WHERE days_since_release IS NOT NULL ORDER BY days_since_release, review_id LIMIT 5)
UNION ALL
SELECT * FROM (
  SELECT 'newest_release', review_id, movie_title, review_date, original_release_date, days_since_release
  FROM enriched WHERE original_release_date = (SELECT max(original_release_date) FROM enriched) AND review_date IS NOT NULL
  ORDER BY review_date, review_id LIMIT 1)
