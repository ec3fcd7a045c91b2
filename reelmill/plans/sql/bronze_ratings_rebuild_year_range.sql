WITH recent AS (
    SELECT * FROM csv_headers
    WHERE source = 'ratings' AND inYearRange AND file_path >= 'ratings/2020'
), stored AS (
    SELECT * FROM csv_bodies SEMI JOIN recent USING (source, file_path)
)
SELECT columnKey, count(recordNumber) AS rowCount,
       count(v[list_position(keys, columnKey)]) AS filledRows
FROM (SELECT DISTINCT unnest(keys) AS columnKey FROM recent) LEFT JOIN stored ON true
WHERE columnKey <> ''
GROUP BY ALL
