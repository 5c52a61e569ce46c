SELECT 'score_10' AS series, CAST(score_10 AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM mart GROUP BY score_10
UNION ALL SELECT 'review_type_encoded', CAST(review_type_encoded AS VARCHAR), CAST(count(*) AS BIGINT) FROM mart GROUP BY review_type_encoded
UNION ALL SELECT 'corpus_source_split', source || '/' || split, CAST(count(*) AS BIGINT) FROM corpus GROUP BY source, split
