SELECT title, releaseYear, min(directorPersonId) AS directorPersonId,
       first(directorName ORDER BY directorPersonId, directorName) AS directorName,
       count(DISTINCT directorPersonId) AS personIds
FROM kept_ratings
WHERE directorPersonId IS NOT NULL AND directorName IS NOT NULL
GROUP BY ALL
