SELECT title, releaseYear, showId, imdbScore AS imdbRating, durationMinutes,
       count(*) OVER (PARTITION BY title, releaseYear) AS listings
FROM typed_listings
WHERE title IS NOT NULL AND type = 'Movie'
QUALIFY row_number() OVER (
    PARTITION BY title, releaseYear
    ORDER BY imdbScore DESC NULLS LAST, durationMinutes DESC NULLS LAST,
             showNumber DESC NULLS LAST, showId DESC NULLS LAST) = 1
