SELECT record_id, source_file, fileYear
FROM rating_rows JOIN ratings_file_lineage ON source_file = sourceFile
