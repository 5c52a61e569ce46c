SELECT CAST(count(*) AS BIGINT) AS reviews, CAST(count(score_100) AS BIGINT) AS parsed_scores,
  CAST(count(*) - count(score_100) AS BIGINT) AS unparsed,
  round(100.0 * count(score_100) / nullif(count(*), 0), 1)::DOUBLE AS parsed_pct,
  CAST(count(review_type_encoded) AS BIGINT) AS has_label
FROM staged
