SELECT recordId, title, ageCertification, directorName, _sourceFile, exportedAt,
       try_cast(regexp_extract(
           COLUMNS(['releaseYear', 'imdbVotes', 'runtimeMinutes', 'directorPersonId']),
           '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER),
       try_cast(regexp_extract(imdbRating, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS imdbRating,
       nullif(regexp_replace(primaryDirector, '(?s)[[:space:]]*,.*', ''), '') AS primaryDirector,
       coalesce(try_cast(regexp_extract(_sourceFile, '/((19|20)[0-9]{2})/', 1) AS INTEGER),
                try_cast(regexp_extract(_sourceFile, '(19|20)[0-9]{2}') AS INTEGER)) AS fileYear
FROM unified_ratings
