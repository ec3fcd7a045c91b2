SELECT _sourceFile, count(*) AS records FROM catalog_file_records GROUP BY ALL
