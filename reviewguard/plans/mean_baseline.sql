, scored_mean AS (SELECT avg(score_10) AS m FROM mart WHERE score_10 IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS rows, any_value(m) AS mean_score, avg(abs(score_10 - m)) AS mae
FROM mart, scored_mean WHERE score_10 IS NOT NULL
