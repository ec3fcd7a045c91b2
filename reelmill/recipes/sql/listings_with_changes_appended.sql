SELECT * FROM title_rows UNION ALL BY NAME SELECT * FROM title_updates
