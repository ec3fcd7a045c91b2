SELECT showId, updateId, changedAt, title FROM typed_listings
WHERE updateId IS NOT NULL AND showId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY showId ORDER BY changedAt DESC NULLS LAST, updateId DESC) = 1
