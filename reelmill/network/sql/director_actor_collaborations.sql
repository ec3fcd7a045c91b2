WITH directed AS (
    SELECT *, count(*) OVER (PARTITION BY person) AS total FROM movie_credits
    WHERE role = 'director'
)
SELECT d.person AS director, a.person AS actor, count(*) AS movies,
       min(d.releaseYear) AS firstYear, max(d.releaseYear) AS lastYear,
       count(*) / max(total) AS shareOfDirector
FROM directed d JOIN movie_credits a USING (movie)
WHERE a.role = 'actor' AND a.person <> d.person
GROUP BY ALL
HAVING movies >= 2
