SELECT updateId, u.title, u.releaseYear, changedAt, recordId, exportedAt, imdbRating, r.imdbVotes
FROM typed_listings u
LEFT JOIN kept_ratings r
       ON u.title = r.title AND u.releaseYear = r.releaseYear
      AND exportedAt <= changedAt AND imdbRating IS NOT NULL
WHERE updateId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY updateId ORDER BY exportedAt DESC, recordId DESC) = 1
