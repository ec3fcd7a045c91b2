SELECT 'bronze_titles' AS tableName, count(*) AS rowCount, count(DISTINCT title) AS distinctTitles
FROM title_rows
UNION ALL SELECT 'bronze_ratings', count(*), count(DISTINCT title) FROM rating_rows
UNION ALL SELECT 'silver_titles', count(*), count(DISTINCT title) FROM kept_titles
UNION ALL SELECT 'silver_ratings', count(*), count(DISTINCT title) FROM kept_ratings
UNION ALL SELECT 'gold_movies', count(*), count(DISTINCT title) FROM gold_movies_conform
