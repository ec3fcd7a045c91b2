SELECT record_id, votes,
       try_cast(regexp_extract(votes, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INTEGER) AS number
FROM rating_rows
