SELECT title, releaseYear, count(*) AS records, count(DISTINCT imdbRating) AS distinctRatings,
       min(imdbRating) AS minRating, max(imdbRating) AS maxRating,
       median(imdbRating) AS medianRating
FROM (SELECT DISTINCT * FROM kept_ratings WHERE imdbRating IS NOT NULL)
GROUP BY ALL
HAVING distinctRatings > 1
