SELECT rowId AS row_id, durationMinutes, showNumber, addedOn FROM typed_listings
WHERE updateId IS NULL
