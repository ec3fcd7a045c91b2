SELECT source_file AS sourceFile, fileYear,
       CASE WHEN regexp_matches(source_file, '/(19|20)[0-9]{2}/') THEN 'folder'
            WHEN fileYear IS NOT NULL THEN 'elsewhere'
            ELSE 'none' END AS yearFrom,
       count(*) AS records, count(DISTINCT record_id) AS distinctRecords,
       count(*) FILTER (releaseYear <> fileYear) AS otherYearRecords
FROM rating_rows JOIN (SELECT DISTINCT * FROM typed_ratings) ON record_id = recordId
GROUP BY ALL
