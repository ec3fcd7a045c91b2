WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY movie) AS size
    FROM (SELECT DISTINCT movie, title, person FROM movie_credits)
), pairs AS (
    SELECT a.movie, a.title, b.movie AS similarRowId, b.title AS similarTitle,
           count(*)::INTEGER AS sharedPeople,
           count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
    FROM people a JOIN people b USING (person)
    WHERE a.movie <> b.movie
    GROUP BY ALL
    HAVING sharedPeople >= 2
)
SELECT movie AS rowId,
       (row_number() OVER (PARTITION BY movie ORDER BY similarity DESC, similarRowId))::INTEGER
           AS place,
       title, similarRowId, similarTitle, sharedPeople, similarity
FROM pairs
QUALIFY place <= 5
