SELECT * RENAME (imdb_score AS imdb_rating), NULL::VARCHAR AS audio_languages,
       NULL::BIGINT AS update_id
FROM title_rows
