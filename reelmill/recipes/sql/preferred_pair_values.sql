SELECT review_id, coalesce(feed_director, catalog_director) AS director,
       coalesce(catalog_year, feed_year) AS year
FROM (SELECT review_id, nullif(trim(COLUMNS('director|year'), ' '), '') FROM match_reviews)
