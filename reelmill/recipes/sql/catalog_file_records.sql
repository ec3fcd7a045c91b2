SELECT v[list_position(keys, 'showid')] AS showId,
       v[list_position(keys, 'type')] AS type,
       v[list_position(keys, 'title')] AS title,
       v[list_position(keys, 'director')] AS director,
       v[list_position(keys, 'cast')] AS "cast",
       v[list_position(keys, 'country')] AS country,
       v[list_position(keys, 'dateadded')] AS dateAdded,
       v[list_position(keys, 'releaseyear')] AS releaseYear,
       v[list_position(keys, 'rating')] AS rating,
       v[list_position(keys, 'duration')] AS duration,
       v[list_position(keys, 'listedin')] AS listedIn,
       v[list_position(keys, 'description')] AS description,
       v[list_position(keys, 'imdbscore')] AS imdbScore,
       v[list_position(keys, 'imdbvotes')] AS imdbVotes,
       file_path AS _sourceFile, recordNumber AS _recordNumber
FROM csv_bodies
WHERE source = 'titles'
