SELECT * EXCLUDE (exportedAt) FROM kept_ratings
