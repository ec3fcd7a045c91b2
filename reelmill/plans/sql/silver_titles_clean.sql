SELECT rowId, showId, type, title, director, "cast", country, dateAdded, releaseYear, rating,
       duration, listedIn, description, imdbScore, imdbVotes, primaryDirector, _sourceFile
FROM kept_titles
