SELECT title, releaseYear, rowId, showId, imdbScore AS imdbRating, duration FROM ranked_listings
WHERE type = 'Movie'
QUALIFY row_number() OVER (
    PARTITION BY title, releaseYear
    ORDER BY imdbScore DESC NULLS LAST, durationMinutes DESC NULLS LAST,
             showNumber DESC NULLS LAST, showId DESC NULLS LAST, rowId) = 1
