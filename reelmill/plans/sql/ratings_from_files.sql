-- A record's place among the files stands in for its id.
WITH cleaned AS (
    SELECT _recordNumber, nullif(trim(COLUMNS(* EXCLUDE (_recordNumber)), ' '), '')
    FROM yearly_file_records
)
SELECT row_number() OVER (ORDER BY _sourceFile, _recordNumber) AS recordId, title,
       coalesce(year, releaseYear, startYear) AS releaseYear,
       coalesce(imdbRating, rating, averageRating) AS imdbRating,
       coalesce(imdbVotes, numVotes, votes) AS imdbVotes,
       coalesce(runtimeMinutes, runtime, runtimeMin) AS runtimeMinutes,
       coalesce(ageCertification, certificate, certification) AS ageCertification,
       coalesce(directors, director) AS primaryDirector,
       directorPersonId, directorName, _sourceFile, NULL::TIMESTAMP AS exportedAt
FROM cleaned
