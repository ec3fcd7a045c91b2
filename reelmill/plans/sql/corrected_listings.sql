-- Each listing id's latest change in place of the first export's rows of that id.
WITH winning_changes AS (
    SELECT * FROM typed_listings
    WHERE updateId IS NOT NULL AND title IS NOT NULL AND regexp_matches(showId, '[0-9]')
    QUALIFY row_number() OVER (
        PARTITION BY showId ORDER BY changedAt DESC NULLS LAST, updateId DESC) = 1
)
SELECT * REPLACE (NULL::BIGINT AS updateId) FROM winning_changes
UNION ALL
SELECT * FROM typed_listings ANTI JOIN winning_changes USING (showId) WHERE updateId IS NULL
