-- Each movie's different directors and actors.
SELECT DISTINCT movie, title, releaseYear, role, trim(name, ' ') AS person
FROM (
    SELECT rowId AS movie, title, releaseYear, 'director' AS role,
           unnest(string_split(director, ',')) AS name
    FROM catalog_movies
    UNION ALL
    SELECT rowId, title, releaseYear, 'actor', unnest(string_split("cast", ','))
    FROM catalog_movies
)
WHERE person <> ''
