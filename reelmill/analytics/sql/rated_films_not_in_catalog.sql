SELECT releaseYear,
       (row_number() OVER (PARTITION BY releaseYear ORDER BY imdbVotes DESC, title))::INTEGER
           AS place,
       title, imdbRating, imdbVotes
FROM best_rating_per_film ANTI JOIN kept_titles USING (title, releaseYear)
WHERE releaseYear BETWEEN 2010 AND 2025 AND imdbVotes IS NOT NULL
QUALIFY place <= 25
