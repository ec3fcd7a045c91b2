SELECT 'titles' AS source, row_id AS sourceId, 'no_title' AS reason, NULL::VARCHAR AS title,
       nullif(trim(release_year, ' '), '') AS yearText, source_file AS sourceFile,
       count(*) AS copies
FROM title_rows
WHERE coalesce(trim(title, ' '), '') = ''
GROUP BY ALL
UNION ALL
SELECT 'ratings', recordId,
       CASE WHEN u.title IS NULL THEN 'no_title'
            WHEN releaseYear IS NULL THEN 'no_year'
            ELSE 'unreadable_year' END,
       u.title, releaseYear, source_file, count(*)
FROM rating_rows JOIN (SELECT DISTINCT * FROM unified_ratings) u ON record_id = recordId
WHERE recordId NOT IN (SELECT recordId FROM kept_ratings)
GROUP BY ALL
