SELECT critic_name, review_date, CAST(count(*) AS BIGINT) AS reviews FROM staged WHERE review_date IS NOT NULL GROUP BY ALL
