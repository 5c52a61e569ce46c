SELECT critic_name, max_reviews_in_7d, burst_review_count, review_count, burst_share FROM dimension ORDER BY max_reviews_in_7d DESC, critic_name LIMIT 10
