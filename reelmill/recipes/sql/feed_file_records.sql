SELECT v[list_position(keys, 'title')] AS title,
       v[list_position(keys, 'year')] AS year,
       v[list_position(keys, 'releaseyear')] AS releaseYear,
       v[list_position(keys, 'startyear')] AS startYear,
       v[list_position(keys, 'imdbrating')] AS imdbRating,
       v[list_position(keys, 'rating')] AS rating,
       v[list_position(keys, 'averagerating')] AS averageRating,
       v[list_position(keys, 'imdbvotes')] AS imdbVotes,
       v[list_position(keys, 'numvotes')] AS numVotes,
       v[list_position(keys, 'votes')] AS votes,
       v[list_position(keys, 'runtimeminutes')] AS runtimeMinutes,
       v[list_position(keys, 'runtime')] AS runtime,
       v[list_position(keys, 'runtimemin')] AS runtimeMin,
       v[list_position(keys, 'agecertification')] AS ageCertification,
       v[list_position(keys, 'certificate')] AS certificate,
       v[list_position(keys, 'certification')] AS certification,
       v[list_position(keys, 'directors')] AS directors,
       v[list_position(keys, 'director')] AS director,
       v[list_position(keys, 'directorpersonid')] AS directorPersonId,
       v[list_position(keys, 'directorname')] AS directorName,
       v[list_position(keys, 'genres')] AS genres,
       v[list_position(keys, 'plotoutline')] AS plotOutline,
       file_path AS _sourceFile, recordNumber AS _recordNumber
FROM csv_bodies
WHERE source = 'ratings'
