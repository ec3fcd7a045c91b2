SELECT title, releaseYear, imdbRating, imdbVotes FROM gold_movies_conform
