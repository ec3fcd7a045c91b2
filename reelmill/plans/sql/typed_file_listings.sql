-- reads listings_from_files for raw_listings
SELECT * FROM typed_listings
