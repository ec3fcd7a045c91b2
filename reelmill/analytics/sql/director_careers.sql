WITH films AS (
    SELECT director, title, if(releaseYear BETWEEN 1900 AND 2099, releaseYear, NULL) AS made,
           if(imdbRating BETWEEN 0 AND 10, imdbRating, NULL) AS score,
           made - lag(made) OVER (PARTITION BY director ORDER BY made) AS pause
    FROM gold_movies_conform
    WHERE director IS NOT NULL
)
SELECT director, count(*) AS movies, min(made) AS firstYear, max(made) AS lastYear,
       nullif(max(pause), 0) AS longestGap, avg(score) AS avgRating,
       first(title ORDER BY score DESC, title) FILTER (score IS NOT NULL) AS bestTitle
FROM films
GROUP BY ALL
