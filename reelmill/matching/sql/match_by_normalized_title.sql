SELECT m.title, m.releaseYear, f.title AS matchedTitle, imdbRating, imdbVotes,
       count(*) OVER (PARTITION BY m.title, m.releaseYear) AS candidates
FROM unmatched_movies m
JOIN best_rating_per_film f
  ON m.releaseYear = f.releaseYear
 AND nullif(regexp_replace(lower(m.title), '[^\p{L}\p{Nd}]', '', 'g'), '')
     = regexp_replace(lower(f.title), '[^\p{L}\p{Nd}]', '', 'g')
QUALIFY row_number() OVER (
    PARTITION BY m.title, m.releaseYear
    ORDER BY imdbRating DESC NULLS LAST, imdbVotes DESC NULLS LAST, f.title) = 1
