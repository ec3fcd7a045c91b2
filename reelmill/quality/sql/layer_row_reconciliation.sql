WITH fated AS (
    SELECT 'titles' AS source, rowId AS id,
           CASE WHEN title IS NULL THEN 'no_key'
                WHEN rowId NOT IN (SELECT rowId FROM kept_titles) THEN 'duplicate'
                WHEN type IS DISTINCT FROM 'Movie' THEN 'not_movie'
                ELSE 'in_gold' END AS fate
    FROM typed_listings
    WHERE updateId IS NULL
    UNION ALL
    SELECT 'ratings', recordId,
           CASE WHEN title IS NULL OR releaseYear IS NULL THEN 'no_key'
                WHEN row_number() OVER (PARTITION BY title, releaseYear) > 1 THEN 'duplicate'
                WHEN m.rowId IS NULL THEN 'not_in_catalog'
                ELSE 'in_gold' END
    FROM typed_ratings LEFT JOIN catalog_movies m USING (title, releaseYear)
), fates AS (
    SELECT 'titles' AS source, unnest(['no_key', 'duplicate', 'not_movie', 'in_gold']) AS fate
    UNION ALL
    SELECT 'ratings', unnest(['no_key', 'duplicate', 'not_in_catalog', 'in_gold'])
)
SELECT source, fate, count(id) AS rowCount FROM fates LEFT JOIN fated USING (source, fate)
GROUP BY ALL
