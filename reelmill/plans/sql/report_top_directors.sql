SELECT director, count(*) AS totalMovies FROM gold_movies_conform WHERE director <> ''
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 25
