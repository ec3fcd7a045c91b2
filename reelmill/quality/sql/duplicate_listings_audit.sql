SELECT d.rowId, d.title, d.releaseYear, d.type, k.rowId AS keptRowId,
       CASE WHEN (d.director IS NULL) <> (k.director IS NULL) THEN 'director'
            WHEN d.addedOn IS DISTINCT FROM k.addedOn THEN 'date'
            WHEN d.showId IS DISTINCT FROM k.showId THEN 'show_id'
            ELSE 'row_id' END AS decidedBy
FROM ranked_listings d
JOIN kept_titles k ON d.title = k.title AND d.releaseYear IS NOT DISTINCT FROM k.releaseYear
                  AND d.type IS NOT DISTINCT FROM k.type
WHERE d.preference > 1
