-- reads current_titles for kept_titles
SELECT * FROM gold_movies_conform
