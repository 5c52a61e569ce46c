SELECT relation, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'stage_reviews' AS relation, 'review_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE review_id IS NULL) AS failures FROM staged
  UNION ALL SELECT 'stage_reviews', 'review_id', 'unique', (SELECT count(*) FROM (SELECT review_id FROM staged WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_reviews', 'review_text', 'not_null', count(*) FILTER (WHERE review_text IS NULL) FROM staged
  UNION ALL SELECT 'stage_reviews', 'split', 'not_null', count(*) FILTER (WHERE split IS NULL) FROM staged
  UNION ALL SELECT 'stage_reviews', 'review_type_encoded', 'accepted_values', count(DISTINCT review_type_encoded) FILTER (WHERE review_type_encoded NOT IN (0, 1)) FROM staged
  UNION ALL SELECT 'stage_reviews', 'split', 'accepted_values', count(DISTINCT split) FILTER (WHERE split NOT IN ('train', 'holdout')) FROM staged
  UNION ALL SELECT 'stage_reviews', 'score_10', 'range', count(*) FILTER (WHERE score_10 < 1 OR score_10 > 10) FROM staged
  UNION ALL SELECT 'stage_movies', 'movie_id', 'not_null', count(*) FILTER (WHERE movie_id IS NULL) FROM movies
  UNION ALL SELECT 'stage_movies', 'movie_id', 'unique', (SELECT count(*) FROM (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'sentiment_corpus', 'label', 'not_null', count(*) FILTER (WHERE label IS NULL) FROM corpus
  UNION ALL SELECT 'sentiment_corpus', 'label', 'accepted_values', count(DISTINCT label) FILTER (WHERE label NOT IN (-1, 1)) FROM corpus
  UNION ALL SELECT 'build_marts', 'review_id', 'not_null', count(*) FILTER (WHERE review_id IS NULL) FROM mart
  UNION ALL SELECT 'build_marts', 'review_id', 'unique', (SELECT count(*) FROM (SELECT review_id FROM mart WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'build_marts', 'critic_std_score_10', 'not_null', count(*) FILTER (WHERE critic_std_score_10 IS NULL) FROM mart
  UNION ALL SELECT 'critic_dimension', 'critic_name', 'not_null', count(*) FILTER (WHERE critic_name IS NULL) FROM dimension
  UNION ALL SELECT 'critic_dimension', 'critic_name', 'unique', (SELECT count(*) FROM (SELECT critic_name FROM dimension WHERE critic_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'burst_activity', 'reviewer_burst_ratio_7d', 'range', count(*) FILTER (WHERE reviewer_burst_ratio_7d <= 0 OR reviewer_burst_ratio_7d > 1) FROM burst
) t0
