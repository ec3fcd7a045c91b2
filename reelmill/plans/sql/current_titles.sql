-- Each key's latest change, or its preferred original if it never changed.
SELECT * FROM (
    SELECT * EXCLUDE (preference) FROM ranked_listings WHERE preference = 1
    UNION ALL BY NAME
    SELECT * FROM typed_listings WHERE title IS NOT NULL AND updateId IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY title, releaseYear, type
                           ORDER BY changedAt DESC NULLS LAST, updateId DESC NULLS LAST) = 1
