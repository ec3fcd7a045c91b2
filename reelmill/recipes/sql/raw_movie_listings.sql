SELECT * FROM title_rows WHERE show_type = 'Movie'
