SELECT title, releaseYear, recordId, imdbRating, imdbVotes, exportedAt FROM kept_ratings
QUALIFY row_number() OVER (PARTITION BY title, releaseYear
                           ORDER BY exportedAt DESC, recordId DESC) = 1
