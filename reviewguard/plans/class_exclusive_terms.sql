, occ AS (
  SELECT s.review_type_encoded, unnest(t.tokens) AS term
  FROM staged s JOIN tokens t USING (review_id) WHERE s.review_type_encoded IS NOT NULL
),
counts AS (SELECT review_type_encoded, term, count(*) AS occurrences FROM occ GROUP BY ALL),
exclusive AS (
  SELECT * FROM counts c WHERE NOT EXISTS (
    SELECT 1 FROM counts o WHERE o.term = c.term AND o.review_type_encoded <> c.review_type_encoded)
),
ranked_terms AS (
  SELECT *, row_number() OVER (PARTITION BY review_type_encoded ORDER BY occurrences DESC, term) AS rk FROM exclusive
)
SELECT CAST(review_type_encoded AS INTEGER) AS review_type_encoded, term, CAST(occurrences AS BIGINT) AS occurrences
FROM ranked_terms WHERE rk <= 100
