SELECT primaryDirector AS director, count(*) AS totalMovies FROM current_titles
WHERE type = 'Movie' AND primaryDirector IS NOT NULL
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 25
