-- Every record of every archived file; number 0 is the header.
WITH files AS (
    SELECT 'titles' AS source, * FROM title_files
    UNION ALL BY NAME
    SELECT 'ratings' AS source, * FROM rating_files
), texts AS (
    SELECT source, file_path,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
                              '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM files
), numbered AS (
    SELECT source, file_path, generate_subscripts(records, 1) - 1 AS recordNumber,
           unnest(records) AS record
    FROM texts
)
SELECT source, file_path, recordNumber,
       list_transform(regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1),
                      lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
FROM numbered
