SELECT file_path AS filePath,
       first(file_path) OVER (PARTITION BY csv_text ORDER BY landed_at, file_path) AS originalPath,
       strlen(csv_text) AS sizeBytes, count(*) OVER (PARTITION BY csv_text) AS setSize
FROM rating_files
WHERE csv_text <> ''
QUALIFY filePath <> originalPath
