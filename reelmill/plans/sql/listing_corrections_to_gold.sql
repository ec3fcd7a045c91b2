SELECT coalesce(new.title, old.title) AS title,
       coalesce(new.releaseYear, old.releaseYear) AS releaseYear,
       CASE WHEN new.title IS NULL THEN 'removed' WHEN old.title IS NULL THEN 'added' ELSE 'kept'
       END AS status,
       new.showId, new.director, new.ageCertification, new.runtimeMinutes, new.imdbRating,
       new.imdbVotes
FROM catalog_movies old
FULL JOIN corrected_gold_movies new
    ON old.title = new.title AND old.releaseYear IS NOT DISTINCT FROM new.releaseYear
