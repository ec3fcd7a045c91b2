SELECT updateId, showId, type AS showType, title, director, "cast" AS castList, country, dateAdded,
       releaseYear, rating, duration, listedIn, description, imdbScore, imdbVotes, audioLanguages,
       _sourceFile AS sourceFile, changedAt, landedAt
FROM raw_listings
WHERE updateId IS NOT NULL
