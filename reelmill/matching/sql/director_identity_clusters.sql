WITH RECURSIVE spellings AS (
    SELECT DISTINCT directorPersonId AS id, directorName AS name FROM typed_ratings
    WHERE directorPersonId IS NOT NULL AND directorName IS NOT NULL
), reaches AS (
    SELECT id AS start, id FROM spellings
    UNION
    SELECT start, b.id FROM reaches JOIN spellings a USING (id) JOIN spellings b USING (name)
)
SELECT start AS directorPersonId, min(id) AS canonicalPersonId, count(DISTINCT id) AS clusterIds,
       count(DISTINCT name) AS clusterNames
FROM reaches JOIN spellings USING (id)
GROUP BY ALL
