SELECT * FROM title_updates WHERE show_id <> '' AND title <> '' AND changed_at IS NOT NULL
