SELECT title, releaseYear, showId, type, "cast", country, dateAdded, rating, duration, listedIn,
       description, m.primaryDirector,
       coalesce(p.directorName, b.primaryDirector, m.primaryDirector) AS director,
       coalesce(m.rating, b.ageCertification) AS ageCertification,
       coalesce(b.runtimeMinutes, m.durationMinutes) AS runtimeMinutes,
       coalesce(b.imdbRating, m.imdbScore) AS imdbRating,
       coalesce(b.imdbVotes, m.imdbVotes) AS imdbVotes
FROM catalog_movies m
LEFT JOIN best_rating_per_film b USING (title, releaseYear)
LEFT JOIN director_by_smallest_person_id p USING (title, releaseYear)
