SELECT _sourceFile, if(landed_at < TIMESTAMP '2026-04-01', 1, 2) AS runNumber,
       count(*) AS records, count(title) AS withTitle, count(genres) AS withGenres
FROM yearly_file_records JOIN rating_files ON _sourceFile = file_path
GROUP BY ALL
