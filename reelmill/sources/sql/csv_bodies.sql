-- The records after each header, with empty fields as null in v.
SELECT *, list_transform(fields, lambda f: nullif(f, '')) AS v
FROM csv_records JOIN csv_headers USING (source, file_path)
WHERE recordNumber > 0
