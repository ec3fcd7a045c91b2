WITH checks AS (
    SELECT title, releaseYear, 'year_missing' AS ruleName, NULL::DOUBLE AS badValue
    FROM gold_movies_conform WHERE releaseYear IS NULL
    UNION ALL SELECT title, releaseYear, 'year_range', releaseYear
    FROM gold_movies_conform WHERE releaseYear NOT BETWEEN 1900 AND 2099
    UNION ALL SELECT title, releaseYear, 'rating_range', imdbRating
    FROM gold_movies_conform WHERE imdbRating NOT BETWEEN 0 AND 10
    UNION ALL SELECT title, releaseYear, 'votes_negative', imdbVotes
    FROM gold_movies_conform WHERE imdbVotes < 0
    UNION ALL SELECT title, releaseYear, 'runtime_range', runtimeMinutes
    FROM gold_movies_conform WHERE runtimeMinutes NOT BETWEEN 1 AND 600
    UNION ALL SELECT title, releaseYear, 'added_before_release', year(addedOn)
    FROM catalog_movies WHERE year(addedOn) < releaseYear
)
SELECT * FROM checks
