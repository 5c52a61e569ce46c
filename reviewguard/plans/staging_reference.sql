-- Shared relations of the staging and mart chain, written independently of the
-- Spark plans: row-level self-joins and windows where the Spark jobs aggregate.
eligible AS (
  SELECT * FROM critic_reviews
  WHERE coalesce(top_critic, false)
    AND critic_name IS NOT NULL AND trim(critic_name, ' ') <> ''
    AND review_content IS NOT NULL AND trim(review_content, ' ') <> ''
),
keyed AS (
  SELECT *,
    md5(concat_ws('|', movie_id, critic_name, CAST(review_date AS VARCHAR), review_content)) AS review_id,
    trim(review_score, ' ') AS s
  FROM eligible
),
scored AS (
  SELECT *,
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
  FROM keyed
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY score_100 DESC NULLS LAST, ingested_at ASC NULLS LAST, publisher_name ASC NULLS LAST,
             review_type ASC NULLS LAST, review_score ASC NULLS LAST) AS rn
  FROM scored
),
staged AS (
  SELECT review_id, movie_id, critic_name, publisher_name,
    CASE WHEN review_date BETWEEN DATE '1900-01-01' AND DATE '2025-01-01' THEN review_date END AS review_date,
    review_content AS review_text,
    CAST(length(review_content) - length(replace(review_content, ' ', '')) + 1 AS INTEGER) AS word_count,
    CASE review_type WHEN 'Fresh' THEN 1 WHEN 'Rotten' THEN 0 END AS review_type_encoded,
    score_100,
    CASE WHEN score_100 IS NULL THEN NULL
         ELSE CAST(least(greatest(round(score_100 / 10), 1), 10) AS INTEGER) END AS score_10,
    CASE WHEN ('0x' || substr(md5(review_id), 1, 8))::BIGINT % 10 < 8 THEN 'train' ELSE 'holdout' END AS split
  FROM ranked WHERE rn = 1
),
movies AS (
  SELECT movie_id, movie_title, original_release_date, CAST(consensus_pct AS DOUBLE) AS consensus_pct, production_company
  FROM films
),
enriched AS (
  SELECT s.*, m.movie_title, m.original_release_date, m.consensus_pct, m.production_company,
    CAST(s.review_date - m.original_release_date AS BIGINT) AS days_since_release,
    (s.review_date - m.original_release_date) < 7 AS is_early_review
  FROM staged s LEFT JOIN movies m USING (movie_id)
),
dated AS (
  SELECT review_id, critic_name, review_date FROM staged WHERE review_date IS NOT NULL
),
same_day AS (
  SELECT d.review_id, d.critic_name, d.review_date,
    count(*) OVER (PARTITION BY d.critic_name, d.review_date) AS reviews_same_day
  FROM dated d
),
flagged AS (
  SELECT *, reviews_same_day > 8 AS is_backfill_batch FROM same_day
),
trail7 AS (
  SELECT a.review_id, count(*) AS last7
  FROM flagged a JOIN flagged b
    ON a.critic_name = b.critic_name AND NOT b.is_backfill_batch
   AND b.review_date BETWEEN a.review_date - 7 AND a.review_date
  WHERE NOT a.is_backfill_batch
  GROUP BY a.review_id
),
critic_totals AS (
  SELECT critic_name, count(*) AS total FROM flagged WHERE NOT is_backfill_batch GROUP BY critic_name
),
burst AS (
  SELECT f.review_id, CAST(f.reviews_same_day AS BIGINT) AS reviews_same_day, f.is_backfill_batch,
    CAST(CASE WHEN NOT f.is_backfill_batch THEN t.last7 END AS BIGINT) AS reviewer_reviews_last_7d,
    CASE WHEN NOT f.is_backfill_batch THEN t.last7::DOUBLE / c.total END AS reviewer_burst_ratio_7d,
    CASE WHEN NOT f.is_backfill_batch THEN t.last7 > 10 END AS is_reviewer_burst_7d,
    CASE WHEN NOT f.is_backfill_batch THEN t.last7::DOUBLE / c.total > 0.3 END AS is_reviewer_burst_normalized,
    CASE WHEN f.is_backfill_batch THEN false ELSE (t.last7 > 10 OR t.last7::DOUBLE / c.total > 0.3) END AS is_reviewer_burst_any
  FROM flagged f LEFT JOIN trail7 t USING (review_id) LEFT JOIN critic_totals c USING (critic_name)
),
critic_stats AS (
  SELECT critic_name, CAST(count(*) AS BIGINT) AS review_count,
    avg(review_type_encoded) AS positive_ratio,
    avg(score_10) AS critic_mean_score_10,
    stddev_samp(score_10) AS critic_std_score_10,
    CAST(count(DISTINCT movie_id) AS BIGINT) AS unique_movies,
    CAST(max(review_date) - min(review_date) AS BIGINT) AS days_active
  FROM staged GROUP BY critic_name
),
publisher_stats AS (
  SELECT publisher_name, avg(score_10) AS publisher_mean_score_10, stddev_samp(score_10) AS publisher_std_score_10
  FROM staged WHERE publisher_name IS NOT NULL GROUP BY publisher_name
),
mart AS (
  SELECT e.review_id, e.movie_id, e.movie_title, e.critic_name, e.publisher_name, e.production_company,
    e.review_date, e.split, e.review_text, e.word_count, e.review_type_encoded, e.score_100, e.score_10,
    e.consensus_pct, e.days_since_release, e.is_early_review,
    b.reviews_same_day, b.is_backfill_batch, b.reviewer_reviews_last_7d, b.reviewer_burst_ratio_7d,
    b.is_reviewer_burst_any,
    cs.review_count, cs.positive_ratio, cs.critic_mean_score_10,
    greatest(coalesce(cs.critic_std_score_10, 0.5), 0.5) AS critic_std_score_10,
    cs.unique_movies, cs.days_active,
    ps.publisher_mean_score_10,
    greatest(coalesce(ps.publisher_std_score_10, 0.5), 0.5) AS publisher_std_score_10,
    (e.score_10 - cs.critic_mean_score_10) / greatest(coalesce(cs.critic_std_score_10, 0.5), 0.5) AS z_score_critic,
    CASE WHEN e.consensus_pct IS NULL THEN 0.0
         ELSE least(greatest(e.consensus_pct / 10, 0), 10) END::DOUBLE AS consensus_score_10,
    abs(e.score_10 - CASE WHEN e.consensus_pct IS NULL THEN 0.0
         ELSE least(greatest(e.consensus_pct / 10, 0), 10) END)::DOUBLE AS consensus_diff,
    abs(e.score_10 - ps.publisher_mean_score_10) / greatest(coalesce(ps.publisher_std_score_10, 0.5), 0.5) AS publisher_z_score
  FROM enriched e
  LEFT JOIN burst b USING (review_id)
  LEFT JOIN critic_stats cs USING (critic_name)
  LEFT JOIN publisher_stats ps USING (publisher_name)
),
dimension AS (
  SELECT cs.*,
    CAST(coalesce(bb.burst_review_count, 0) AS BIGINT) AS burst_review_count,
    CAST(coalesce(bb.max7, 0) AS BIGINT) AS max_reviews_in_7d,
    coalesce(bb.burst_review_count, 0)::DOUBLE / cs.review_count AS burst_share
  FROM critic_stats cs LEFT JOIN (
    SELECT f.critic_name, count(*) FILTER (WHERE b.is_reviewer_burst_any) AS burst_review_count,
      max(b.reviewer_reviews_last_7d) AS max7
    FROM burst b JOIN flagged f USING (review_id)
    WHERE NOT b.is_backfill_batch GROUP BY f.critic_name
  ) bb USING (critic_name)
),
corpus AS (
  SELECT review AS text,
    CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 END AS label,
    'external' AS source, 'train' AS split
  FROM labelled_reviews WHERE review IS NOT NULL
  UNION ALL
  SELECT review_text, CASE WHEN review_type_encoded = 1 THEN 1 ELSE -1 END, 'critic', split
  FROM staged WHERE review_type_encoded IS NOT NULL
)
