SELECT 'raw_reviews' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM critic_reviews
UNION ALL SELECT 'raw_movies', CAST(count(*) AS BIGINT), 14 FROM films
UNION ALL SELECT 'raw_corpus', CAST(count(*) AS BIGINT), 2 FROM labelled_reviews
