, reasoned AS (
  SELECT *,
    CASE WHEN top_critic IS NULL OR NOT top_critic THEN 'not_top_critic'
         WHEN review_content IS NULL OR trim(review_content, ' ') = '' THEN 'no_text'
         WHEN critic_name IS NULL OR trim(critic_name, ' ') = '' THEN 'no_critic' END AS reason
  FROM critic_reviews
)
SELECT movie_id, critic_name, top_critic, publisher_name, review_type, review_score, review_date, review_content, ingested_at, reason
FROM reasoned WHERE reason IS NOT NULL
UNION ALL
SELECT movie_id, critic_name, top_critic, publisher_name, review_type, review_score, review_date, review_content, ingested_at, 'duplicate'
FROM ranked WHERE rn > 1
