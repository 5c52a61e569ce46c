SELECT review_id, reviews_same_day, is_backfill_batch, reviewer_reviews_last_7d, reviewer_burst_ratio_7d, is_reviewer_burst_7d, is_reviewer_burst_normalized, is_reviewer_burst_any FROM burst
