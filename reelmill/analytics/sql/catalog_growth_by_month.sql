WITH months AS (
    SELECT type, date_trunc('month', addedOn)::DATE AS monthStart, count(*) AS added,
           median(year(addedOn) - releaseYear) FILTER (releaseYear BETWEEN 1900 AND 2099)
               AS medianAge
    FROM kept_titles
    WHERE addedOn IS NOT NULL
    GROUP BY ALL
)
SELECT type, monthStart, added,
       (sum(added) OVER (PARTITION BY type ORDER BY monthStart))::BIGINT AS addedSoFar, medianAge
FROM months
