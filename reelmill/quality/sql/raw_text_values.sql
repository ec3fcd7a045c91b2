-- Every text value of both raw sources, nulls included. An empty source gives one row per column,
-- whose id is null.
SELECT 'title_rows' AS tableName, row_id AS id, columnName, raw, nullif(trim(raw, ' '), '') AS value
FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN title_rows t ON true)
UNPIVOT INCLUDE NULLS (raw FOR columnName IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'rating_rows', record_id, columnName, raw, nullif(trim(raw, ' '), '')
FROM (SELECT r.* FROM (SELECT 1) LEFT JOIN rating_rows r ON true)
UNPIVOT INCLUDE NULLS (raw FOR columnName IN (COLUMNS(* EXCLUDE (record_id, exported_at))))
