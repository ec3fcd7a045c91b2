SELECT * FROM unified_ratings
