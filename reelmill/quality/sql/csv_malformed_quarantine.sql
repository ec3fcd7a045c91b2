SELECT source, file_path AS filePath, recordNumber,
       CASE WHEN len(fields) < len(header) THEN 'short'
            WHEN len(fields) > len(header) THEN 'long'
            ELSE 'repeated_header' END AS reason,
       len(fields)::INTEGER AS fieldCount, len(header)::INTEGER AS headerCount
FROM csv_bodies
WHERE file_path LIKE '%.csv' AND (len(fields) <> len(header) OR fields = header)
