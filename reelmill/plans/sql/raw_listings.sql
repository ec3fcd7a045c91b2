-- The first export and the later changes together, under their silver names.
SELECT row_id AS rowId, show_id AS showId, show_type AS type, title, director, cast_list AS "cast",
       country, date_added AS dateAdded, release_year AS releaseYear, rating, duration,
       listed_in AS listedIn, description, imdb_score AS imdbScore, imdb_votes AS imdbVotes,
       source_file AS _sourceFile, audio_languages AS audioLanguages, update_id AS updateId,
       changed_at AS changedAt, landed_at AS landedAt
FROM (SELECT * FROM title_rows UNION ALL BY NAME SELECT * FROM title_updates)
