-- reads listings_from_files for raw_listings
-- reads ratings_from_files for unified_ratings
SELECT * FROM gold_movies_conform
