SELECT title, releaseYear, type, showId, primaryDirector, rating, duration, imdbScore, updateId,
       changedAt
FROM current_titles
