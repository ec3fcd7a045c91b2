SELECT title, releaseYear, m.rowId, recordId,
       CASE WHEN b.imdbRating IS NOT NULL THEN 'ratings'
            WHEN m.imdbScore IS NOT NULL THEN 'titles' ELSE 'none' END AS ratingFrom,
       CASE WHEN b.imdbVotes IS NOT NULL THEN 'ratings'
            WHEN m.imdbVotes IS NOT NULL THEN 'titles' ELSE 'none' END AS votesFrom,
       CASE WHEN p.directorName IS NOT NULL THEN 'person_id'
            WHEN b.primaryDirector IS NOT NULL THEN 'ratings'
            WHEN m.primaryDirector IS NOT NULL THEN 'titles' ELSE 'none' END AS directorFrom,
       CASE WHEN m.rating IS NOT NULL THEN 'titles'
            WHEN b.ageCertification IS NOT NULL THEN 'ratings' ELSE 'none' END AS certificationFrom,
       CASE WHEN b.runtimeMinutes IS NOT NULL THEN 'ratings'
            WHEN m.durationMinutes IS NOT NULL THEN 'titles' ELSE 'none' END AS runtimeFrom
FROM catalog_movies m
LEFT JOIN best_rating_per_film b USING (title, releaseYear)
LEFT JOIN director_by_smallest_person_id p USING (title, releaseYear)
