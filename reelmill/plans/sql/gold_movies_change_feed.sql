WITH paired AS (
    SELECT n.title, n.releaseYear, o.title IS NULL AS inserted,
           concat_ws(',',
               if(n.ageCertification IS DISTINCT FROM o.ageCertification, 'ageCertification', NULL),
               if(n.director IS DISTINCT FROM o.director, 'director', NULL),
               if(n.imdbRating IS DISTINCT FROM o.imdbRating, 'imdbRating', NULL),
               if(n.imdbVotes IS DISTINCT FROM o.imdbVotes, 'imdbVotes', NULL),
               if(n.runtimeMinutes IS DISTINCT FROM o.runtimeMinutes, 'runtimeMinutes', NULL)
           ) AS changed,
           o.imdbRating AS oldRating, n.imdbRating AS newRating,
           o.director AS oldDirector, n.director AS newDirector
    FROM gold_movies_upsert n
    LEFT JOIN early_gold_movies o
        ON n.title = o.title AND n.releaseYear IS NOT DISTINCT FROM o.releaseYear
)
SELECT title, releaseYear, if(inserted, 'insert', 'update') AS changeType,
       if(inserted, NULL, changed) AS changedColumns, oldRating, newRating, oldDirector, newDirector
FROM paired
WHERE inserted OR changed <> ''
