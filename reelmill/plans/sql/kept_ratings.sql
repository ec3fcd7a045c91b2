SELECT recordId, title, releaseYear, imdbRating, imdbVotes, runtimeMinutes, ageCertification,
       primaryDirector, directorPersonId, directorName, fileYear, _sourceFile, exportedAt
FROM typed_ratings
WHERE title IS NOT NULL AND releaseYear IS NOT NULL
