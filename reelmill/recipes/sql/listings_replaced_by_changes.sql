SELECT * FROM title_updates
