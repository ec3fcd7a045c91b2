-- The first export's rows with a title, numbered by preference within their key.
SELECT *, row_number() OVER (
           PARTITION BY title, releaseYear, type
           ORDER BY director IS NULL, addedOn DESC NULLS LAST, showNumber DESC NULLS LAST,
                    showId DESC NULLS LAST, rowId) AS preference
FROM typed_listings
WHERE title IS NOT NULL AND updateId IS NULL
