WITH own_fields AS (
    SELECT row_number() OVER (ORDER BY _sourceFile, _recordNumber) AS recordId,
           nullif(trim(COLUMNS(['rating', 'imdbRating', 'averageRating', 'genres']), ' '), '')
    FROM yearly_file_records
), own_ratings AS (
    SELECT t.* EXCLUDE (imdbRating), o.genres,
           try_cast(regexp_extract(coalesce(o.rating, o.imdbRating, o.averageRating),
                                   '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS score
    FROM typed_file_ratings t JOIN own_fields o USING (recordId)
), best_by_title AS (
    SELECT DISTINCT ON (title) * FROM own_ratings
    ORDER BY title, score DESC NULLS LAST, imdbVotes DESC NULLS LAST, recordId
), person_by_title AS (
    SELECT title, first(directorName ORDER BY directorPersonId, directorName) AS directorName
    FROM own_ratings WHERE directorPersonId IS NOT NULL AND directorName IS NOT NULL
    GROUP BY ALL
), movie_by_title AS (
    SELECT DISTINCT ON (title) * FROM typed_file_listings WHERE title IS NOT NULL AND type = 'Movie'
    ORDER BY title, director IS NULL, addedOn DESC NULLS LAST, showNumber DESC NULLS LAST,
             showId DESC NULLS LAST, rowId
)
SELECT title, m.releaseYear, showId, type, "cast", country, dateAdded, rating, duration,
       coalesce(b.genres, m.listedIn) AS listedIn, description, m.primaryDirector,
       coalesce(p.directorName, b.primaryDirector, m.primaryDirector) AS director,
       coalesce(b.ageCertification, m.rating) AS ageCertification,
       coalesce(b.runtimeMinutes, m.durationMinutes) AS runtimeMinutes,
       coalesce(b.score, m.imdbScore) AS imdbRating, coalesce(b.imdbVotes, m.imdbVotes) AS imdbVotes
FROM movie_by_title m LEFT JOIN best_by_title b USING (title) LEFT JOIN person_by_title p USING (title)
