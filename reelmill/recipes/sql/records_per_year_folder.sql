SELECT split_part(file_path, '/', 2)::INTEGER AS fileYear, count(DISTINCT file_path) AS files,
       count(_recordNumber) AS records
FROM rating_files LEFT JOIN feed_file_records ON file_path = _sourceFile
WHERE csv_text <> '' AND regexp_full_match(file_path, 'ratings/20(1[0-9]|2[0-5])/[^/]*\.csv')
GROUP BY ALL
