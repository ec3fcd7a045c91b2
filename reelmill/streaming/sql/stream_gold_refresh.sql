SELECT title, releaseYear, showId, director, ageCertification, runtimeMinutes, imdbRating, imdbVotes
FROM gold_movies_upsert
