SELECT ageCertification, count(*) AS total FROM gold_movies_conform WHERE ageCertification <> ''
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 25
