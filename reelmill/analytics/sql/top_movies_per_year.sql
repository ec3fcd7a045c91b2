SELECT releaseYear,
       (row_number() OVER (PARTITION BY releaseYear
                           ORDER BY imdbRating DESC, imdbVotes DESC, title))::INTEGER AS place,
       title, director, imdbRating, imdbVotes
FROM gold_movies_conform
WHERE releaseYear IS NOT NULL AND imdbRating BETWEEN 0 AND 10 AND imdbVotes >= 1000
QUALIFY place <= 25
