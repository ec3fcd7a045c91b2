SELECT _sourceFile, count(*) AS records, count(DISTINCT title) AS distinctTitles,
       count(coalesce(imdbRating, rating, averageRating)) AS withRating
FROM yearly_file_records
GROUP BY ALL
