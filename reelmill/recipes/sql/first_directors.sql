SELECT rowId AS row_id, primaryDirector FROM typed_listings WHERE updateId IS NULL
