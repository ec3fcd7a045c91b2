SELECT DISTINCT * EXCLUDE (exportedAt), if(exportedAt < TIMESTAMP '2026-04-01', 1, 2) AS runNumber
FROM kept_ratings
