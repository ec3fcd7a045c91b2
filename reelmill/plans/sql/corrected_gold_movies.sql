-- reads corrected_listings for typed_listings
SELECT * FROM gold_movies_conform
