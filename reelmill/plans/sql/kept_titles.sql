SELECT * EXCLUDE (preference) FROM ranked_listings WHERE preference = 1
