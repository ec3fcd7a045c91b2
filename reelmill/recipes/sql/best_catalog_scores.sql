SELECT title, releaseYear, showId, imdbScore AS imdbRating, imdbVotes FROM typed_listings
WHERE title IS NOT NULL AND type = 'Movie'
QUALIFY row_number() OVER (
    PARTITION BY title, releaseYear
    ORDER BY imdbScore DESC NULLS LAST, imdbVotes DESC NULLS LAST, showId NULLS LAST) = 1
