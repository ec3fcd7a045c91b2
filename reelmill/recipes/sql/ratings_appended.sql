SELECT * FROM rating_rows
