-- Each field's first non-blank alias, still as text.
WITH cleaned AS (
    SELECT record_id, exported_at,
           nullif(trim(COLUMNS(* EXCLUDE (record_id, exported_at)), ' '), '')
    FROM rating_rows
)
SELECT record_id AS recordId, title, coalesce(release_year, start_year) AS releaseYear,
       coalesce(imdb_rating, rating, average_rating) AS imdbRating,
       director_person_id AS directorPersonId, director_name AS directorName,
       source_file AS _sourceFile, exported_at AS exportedAt,
       coalesce(num_votes, votes) AS imdbVotes, coalesce(runtime, runtime_min) AS runtimeMinutes,
       coalesce(certificate, certification) AS ageCertification,
       coalesce(directors, director) AS primaryDirector
FROM cleaned
