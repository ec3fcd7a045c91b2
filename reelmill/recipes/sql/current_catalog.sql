SELECT title, releaseYear, type, showId, rowId, updateId FROM current_titles
