-- reads early_ratings for kept_ratings
SELECT * FROM gold_movies_conform
