, series_values AS (
  SELECT 'score_100' AS series, score_100::DOUBLE AS v FROM mart WHERE score_100 IS NOT NULL
  UNION ALL SELECT 'days_since_release', days_since_release::DOUBLE FROM mart WHERE days_since_release IS NOT NULL
  UNION ALL SELECT 'reviewer_reviews_last_7d', reviewer_reviews_last_7d::DOUBLE FROM mart WHERE reviewer_reviews_last_7d IS NOT NULL
),
raw_bounds AS (
  SELECT series,
    CASE WHEN series = 'days_since_release' THEN -60.0 ELSE min(v) END AS lo0,
    CASE WHEN series = 'days_since_release' THEN 180.0 ELSE max(v) END AS hi0,
    CASE WHEN series = 'days_since_release' THEN 60 ELSE 40 END AS bins
  FROM series_values GROUP BY series
),
bounds AS (
  SELECT series, bins,
    CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END::DOUBLE AS lo,
    CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END::DOUBLE AS hi
  FROM raw_bounds
),
binned AS (
  SELECT s.series, least(floor((s.v - b.lo) / ((b.hi - b.lo) / b.bins)), b.bins - 1)::INTEGER AS bin
  FROM series_values s JOIN bounds b USING (series)
  WHERE s.v >= b.lo AND s.v <= b.hi
),
bin_grid AS (
  SELECT series, unnest(range(bins)) AS bin, lo, hi, bins FROM bounds
),
counted AS (
  SELECT g.series, g.bin::INTEGER AS bin, g.lo + g.bin * ((g.hi - g.lo) / g.bins) AS bin_low,
    g.lo + (g.bin + 1) * ((g.hi - g.lo) / g.bins) AS bin_high,
    (SELECT count(*) FROM binned x WHERE x.series = g.series AND x.bin = g.bin) AS rows,
    (g.hi - g.lo) / g.bins AS w
  FROM bin_grid g
)
SELECT series, bin, bin_low, bin_high, CAST(rows AS BIGINT) AS rows,
  rows / (sum(rows) OVER (PARTITION BY series) * w) AS density
FROM counted
