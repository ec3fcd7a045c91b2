SELECT * FROM kept_titles WHERE type = 'Movie'
