-- reads ratings_from_files for unified_ratings
SELECT * FROM typed_ratings
