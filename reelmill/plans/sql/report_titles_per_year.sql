SELECT releaseYear, count(*) AS totalTitles FROM gold_movies_conform
GROUP BY ALL ORDER BY 1 NULLS FIRST
