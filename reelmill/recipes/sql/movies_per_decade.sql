SELECT floor(releaseYear / 10)::BIGINT * 10 AS decade, count(*) AS movies,
       count(DISTINCT director) AS directors
FROM gold_movies_conform
GROUP BY ALL
