SELECT * FROM (
    SELECT title, releaseYear,
           unnest(['director', 'ageCertification', 'runtimeMinutes']) AS fieldName,
           unnest([m.primaryDirector, m.rating, m.durationMinutes::VARCHAR]) AS titlesValue,
           unnest([b.primaryDirector, b.ageCertification, b.runtimeMinutes::VARCHAR])
               AS ratingsValue
    FROM catalog_movies m JOIN best_rating_per_film b USING (title, releaseYear)
)
WHERE titlesValue <> ratingsValue
