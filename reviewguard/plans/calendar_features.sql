, refs AS (SELECT review_ref, min(trim(creation_date, ' ')) AS s FROM partner_reviews GROUP BY review_ref),
parsed_dates AS (
  SELECT review_ref,
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%dT%H:%M:%S')::DATE
         WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y')::DATE END AS review_date
  FROM refs
)
SELECT review_ref, review_date, CAST(year(review_date) AS INTEGER) AS review_year, CAST(month(review_date) AS INTEGER) AS review_month FROM parsed_dates
