, long_values AS (
  UNPIVOT (SELECT is_reviewer_burst_any, score_10::DOUBLE AS score_10, days_since_release::DOUBLE AS days_since_release,
                  reviewer_reviews_last_7d::DOUBLE AS reviewer_reviews_last_7d, z_score_critic, consensus_diff,
                  word_count::DOUBLE AS word_count FROM mart)
  ON score_10, days_since_release, reviewer_reviews_last_7d, z_score_critic, consensus_diff, word_count
  INTO NAME column_name VALUE v
),
grouped AS (
  SELECT 'all' AS grp, column_name, v FROM long_values
  UNION ALL SELECT CASE WHEN is_reviewer_burst_any THEN 'burst' ELSE 'no_burst' END, column_name, v
  FROM long_values WHERE is_reviewer_burst_any IS NOT NULL
),
grid AS (
  SELECT g.grp, c.column_name FROM (SELECT unnest(['all', 'burst', 'no_burst']) AS grp) g,
    (SELECT unnest(['score_10', 'days_since_release', 'reviewer_reviews_last_7d', 'z_score_critic', 'consensus_diff', 'word_count']) AS column_name) c
)
SELECT g.grp, g.column_name, CAST(count(x.v) AS BIGINT) AS count, avg(x.v) AS mean, stddev_samp(x.v) AS std, min(x.v) AS min,
  quantile_cont(x.v, 0.25) AS p25, quantile_cont(x.v, 0.5) AS p50, quantile_cont(x.v, 0.75) AS p75,
  quantile_cont(x.v, 0.95) AS p95, max(x.v) AS max
FROM grid g LEFT JOIN grouped x USING (grp, column_name)
GROUP BY g.grp, g.column_name
