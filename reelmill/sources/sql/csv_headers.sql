-- Each file's header, as written and reduced to lower-case letters and digits.
SELECT source, file_path, fields AS header,
       list_transform(fields, lambda f: lower(regexp_replace(f, '[^A-Za-z0-9]', '', 'g'))) AS keys,
       regexp_full_match(file_path, 'ratings/20(1[0-9]|2[0-5])/[^/]*\.csv') AS inYearRange
FROM csv_records
WHERE recordNumber = 0
