WITH listed AS (
    SELECT releaseYear, imdbVotes, if(imdbRating BETWEEN 0 AND 10, imdbRating, NULL) AS score,
           list_distinct([nullif(trim(g, ' '), '') FOR g IN string_split(listedIn, ',')]) AS genres
    FROM gold_movies_conform
)
SELECT genre, releaseYear, count(*) AS movies, count(score) AS ratedMovies, avg(score) AS avgRating,
       sum(score * imdbVotes) FILTER (imdbVotes > 0)
           / sum(imdbVotes) FILTER (imdbVotes > 0 AND score IS NOT NULL) AS weightedRating
FROM (SELECT *, unnest(if(len(genres) > 0, genres, [NULL])) AS genre FROM listed)
GROUP BY ALL
