-- Cleaned and typed, with the numbers and the date that the rules read from free text.
WITH cleaned AS (
    SELECT rowId, updateId, changedAt, landedAt,
           nullif(trim(COLUMNS(* EXCLUDE (rowId, updateId, changedAt, landedAt)), ' '), '')
    FROM raw_listings
)
SELECT * EXCLUDE (releaseYear, imdbVotes, imdbScore),
       try_cast(regexp_extract(COLUMNS(['releaseYear', 'imdbVotes']),
                               '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER),
       try_cast(regexp_extract(imdbScore, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS imdbScore,
       nullif(regexp_replace(director, '(?s)[[:space:]]*,.*', ''), '') AS primaryDirector,
       try_cast(regexp_extract(showId, '[0-9]+') AS INTEGER) AS showNumber,
       try_cast(regexp_extract(duration, '[0-9]+') AS INTEGER) AS durationMinutes,
       try_strptime(regexp_extract(dateAdded, '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$'),
                    '%B %d, %Y')::DATE AS addedOn
FROM cleaned
