SELECT * FROM gold_movies_conform ORDER BY title, releaseYear NULLS FIRST LIMIT 25
