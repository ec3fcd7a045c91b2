SELECT title, releaseYear
FROM catalog_movies ANTI JOIN best_rating_per_film USING (title, releaseYear)
WHERE releaseYear IS NOT NULL
