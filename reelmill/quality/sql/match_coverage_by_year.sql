SELECT releaseYear, count(*) AS movies, count(recordId) AS matched,
       count(*) FILTER (recordId IS NULL AND title IN (SELECT title FROM kept_ratings))
           AS titleOnly,
       movies - matched - titleOnly AS notFound, matched / movies AS matchRate
FROM catalog_movies LEFT JOIN best_rating_per_film USING (title, releaseYear)
GROUP BY releaseYear
