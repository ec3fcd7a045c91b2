SELECT releaseYear, count(*) AS totalTitles FROM full_rebuild_from_files
GROUP BY ALL ORDER BY 1 NULLS FIRST
