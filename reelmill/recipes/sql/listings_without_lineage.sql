SELECT rowId, showId, type AS showType, title, director, "cast" AS castList, country, dateAdded,
       releaseYear, rating, duration, listedIn, description, imdbScore, imdbVotes
FROM raw_listings
WHERE updateId IS NULL
