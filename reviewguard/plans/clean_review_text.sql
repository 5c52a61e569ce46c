SELECT review_id, text_cleaned FROM cleaned
