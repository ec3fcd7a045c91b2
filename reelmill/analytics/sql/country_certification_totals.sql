WITH listed AS (
    SELECT ageCertification,
           list_distinct([nullif(trim(c, ' '), '') FOR c IN string_split(country, ',')]) AS places
    FROM gold_movies_conform
), placed AS (
    SELECT unnest(if(len(places) > 0, places, [NULL])) AS country, ageCertification FROM listed
)
SELECT 'both' AS level, country, ageCertification, count(*) AS movies FROM placed GROUP BY ALL
UNION ALL SELECT 'country', country, NULL, count(*) FROM placed GROUP BY country
UNION ALL SELECT 'certification', NULL, ageCertification, count(*) FROM listed GROUP BY 3
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM listed
