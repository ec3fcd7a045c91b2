SELECT DISTINCT * FROM kept_ratings SEMI JOIN best_rating_per_film USING (recordId)
