WITH changes AS (
    SELECT * FROM typed_listings
    WHERE title IS NOT NULL AND changedAt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, releaseYear, type, changedAt
                               ORDER BY updateId DESC) = 1
), openings AS (
    SELECT * FROM changes
    WINDOW listing AS (PARTITION BY title, releaseYear, type ORDER BY changedAt)
    QUALIFY row_number() OVER listing = 1
         OR director IS DISTINCT FROM lag(director) OVER listing
         OR rating IS DISTINCT FROM lag(rating) OVER listing
         OR duration IS DISTINCT FROM lag(duration) OVER listing
)
SELECT title, releaseYear, type, (row_number() OVER listing)::INTEGER AS versionNumber,
       director, rating, duration, updateId, changedAt AS validFrom,
       lead(changedAt) OVER listing AS validTo
FROM openings
WINDOW listing AS (PARTITION BY title, releaseYear, type ORDER BY changedAt)
