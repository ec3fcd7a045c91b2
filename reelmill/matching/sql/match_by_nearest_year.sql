SELECT title, m.releaseYear, f.releaseYear AS matchedYear,
       f.releaseYear - m.releaseYear AS yearGap, imdbRating, imdbVotes
FROM unmatched_movies m JOIN best_rating_per_film f USING (title)
WHERE abs(f.releaseYear::BIGINT - m.releaseYear) <= 2
QUALIFY row_number() OVER (PARTITION BY title, m.releaseYear ORDER BY abs(yearGap), yearGap) = 1
