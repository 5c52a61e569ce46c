SELECT CAST(count(*) AS BIGINT) AS reviews, CAST(count(review_date) AS BIGINT) AS with_usable_date,
  CAST(count(*) FILTER (WHERE is_backfill_batch) AS BIGINT) AS in_archive_backfill,
  CAST(count(reviewer_reviews_last_7d) AS BIGINT) AS with_burst_features,
  count(*) FILTER (WHERE days_since_release < 7)::DOUBLE / nullif(count(days_since_release), 0) AS early_share,
  count(*) FILTER (WHERE is_reviewer_burst_any)::DOUBLE / nullif(count(is_reviewer_burst_any), 0) AS bursty_share
FROM mart
