SELECT title, releaseYear, m.imdbScore, m.imdbVotes,
       b.imdbRating AS feed_imdbRating, b.imdbVotes AS feed_imdbVotes
FROM catalog_movies m LEFT JOIN best_rating_per_film b USING (title, releaseYear)
