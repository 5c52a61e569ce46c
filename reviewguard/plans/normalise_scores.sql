, all_scores AS (
  SELECT review_score, trim(review_score, ' ') AS s, CAST(count(*) AS BIGINT) AS rows
  FROM critic_reviews GROUP BY review_score
),
parsed_scores AS (
  SELECT review_score, rows,
    CASE
      WHEN review_score IS NULL THEN NULL
      WHEN regexp_full_match(s, '[0-9]+(\.[0-9]+)? *%')
        THEN CAST(regexp_extract(s, '^[0-9]+(\.[0-9]+)?', 0) AS DOUBLE)
      WHEN regexp_full_match(s, '[0-9]+(\.[0-9]+)? */ *[0-9]+(\.[0-9]+)?')
        THEN CASE WHEN CAST(regexp_extract(s, '[0-9]+(\.[0-9]+)?$', 0) AS DOUBLE) = 0 THEN NULL
                  ELSE CAST(100 AS DOUBLE) * CAST(regexp_extract(s, '^[0-9]+(\.[0-9]+)?', 0) AS DOUBLE)
                       / CAST(regexp_extract(s, '[0-9]+(\.[0-9]+)?$', 0) AS DOUBLE) END
      WHEN regexp_full_match(s, '[0-9]+(\.[0-9]+)?')
        THEN CASE WHEN CAST(s AS DOUBLE) <= 5 THEN CAST(s AS DOUBLE) * 20
                  WHEN CAST(s AS DOUBLE) <= 10 THEN CAST(s AS DOUBLE) * 10
                  WHEN CAST(s AS DOUBLE) <= 100 THEN CAST(s AS DOUBLE) END
      ELSE CASE upper(s)
        WHEN 'A+' THEN 100.0 WHEN 'A' THEN 95.0 WHEN 'A-' THEN 90.0
        WHEN 'B+' THEN 87.0 WHEN 'B' THEN 83.0 WHEN 'B-' THEN 80.0
        WHEN 'C+' THEN 77.0 WHEN 'C' THEN 73.0 WHEN 'C-' THEN 70.0
        WHEN 'D+' THEN 67.0 WHEN 'D' THEN 63.0 WHEN 'D-' THEN 60.0
        WHEN 'F' THEN 50.0 END
    END::DOUBLE AS score_100
  FROM all_scores
)
SELECT review_score, rows, score_100,
  CASE WHEN score_100 IS NULL THEN NULL
       ELSE CAST(least(greatest(round(score_100 / 10), 1), 10) AS INTEGER) END AS score_10
FROM parsed_scores
