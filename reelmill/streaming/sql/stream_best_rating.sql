SELECT title, releaseYear, b.recordId, b.imdbRating, b.imdbVotes, max(exportedAt) AS lastExportedAt
FROM best_rating_per_film b JOIN kept_ratings USING (title, releaseYear)
GROUP BY ALL
