WITH headers AS (
    SELECT * FROM csv_headers WHERE source = 'ratings'
), sizes AS (
    SELECT file_path, count(*) AS n FROM csv_bodies WHERE source = 'ratings' GROUP BY ALL
)
SELECT array_to_string(keys, ',') AS layout, coalesce(len(keys), 0)::INTEGER AS columnCount,
       count(*) AS files, coalesce(sum(n), 0)::BIGINT AS records,
       min(landed_at) AS firstLandedAt, max(landed_at) AS lastLandedAt
FROM rating_files LEFT JOIN headers USING (file_path) LEFT JOIN sizes USING (file_path)
WHERE file_path LIKE '%.csv'
GROUP BY ALL
