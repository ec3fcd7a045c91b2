-- A record's place among the files stands in for its id.
SELECT row_number() OVER (ORDER BY _sourceFile, _recordNumber) AS rowId, * EXCLUDE (_recordNumber),
       NULL::BIGINT AS updateId, NULL::TIMESTAMP AS changedAt, NULL::TIMESTAMP AS landedAt
FROM catalog_file_records
