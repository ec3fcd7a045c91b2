SELECT * EXCLUDE (_recordNumber) FROM catalog_file_records
