SELECT title, releaseYear, recordId, imdbRating, imdbVotes, runtimeMinutes, ageCertification,
       primaryDirector, count(*) OVER (PARTITION BY title, releaseYear) AS candidates
FROM kept_ratings
QUALIFY row_number() OVER (
    PARTITION BY title, releaseYear
    ORDER BY imdbRating DESC NULLS LAST, imdbVotes DESC NULLS LAST, recordId) = 1
