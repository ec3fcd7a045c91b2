WITH title_columns AS (
    SELECT 'bronze_titles' AS tableName, name, row_number() OVER () AS place, value,
           (SELECT count(*) FROM title_rows) AS rowCount
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM title_rows) ON COLUMNS(*))
), rating_columns AS (
    SELECT 'bronze_ratings' AS tableName, name, row_number() OVER () AS place, value,
           (SELECT count(*) FROM rating_rows) AS rowCount
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM rating_rows) ON COLUMNS(*))
)
SELECT tableName, name AS columnName, place::INTEGER AS columnNumber, rowCount, value AS filledRows
FROM (SELECT * FROM title_columns UNION ALL SELECT * FROM rating_columns)
