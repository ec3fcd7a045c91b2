SELECT DISTINCT * FROM silver_ratings_clean
