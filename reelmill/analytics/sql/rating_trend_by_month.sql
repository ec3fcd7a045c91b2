WITH months AS (
    SELECT title, releaseYear, date_trunc('month', exportedAt)::DATE AS monthStart,
           imdbRating, imdbVotes
    FROM kept_ratings
    WHERE imdbRating IS NOT NULL AND imdbVotes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, releaseYear, monthStart
                               ORDER BY exportedAt DESC, recordId DESC) = 1
)
SELECT *, lag(imdbRating) OVER film AS previousRating,
       imdbVotes::BIGINT - lag(imdbVotes) OVER film AS votesGained
FROM months
WINDOW film AS (PARTITION BY title, releaseYear ORDER BY monthStart)
