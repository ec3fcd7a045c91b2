SELECT * FROM silver_ratings_clean
