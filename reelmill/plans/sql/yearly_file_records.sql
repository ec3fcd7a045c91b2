SELECT * FROM feed_file_records
WHERE _sourceFile IN (SELECT file_path FROM csv_headers WHERE inYearRange)
