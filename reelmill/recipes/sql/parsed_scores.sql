SELECT record_id, rating,
       try_cast(regexp_extract(rating, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS number
FROM rating_rows
