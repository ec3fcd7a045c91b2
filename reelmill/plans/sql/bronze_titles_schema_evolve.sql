SELECT rowId, updateId, showId, title, releaseYear, audioLanguages, changedAt, landedAt, _sourceFile
FROM raw_listings
