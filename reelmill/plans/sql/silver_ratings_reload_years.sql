SELECT fileYear, count(*) AS records, count(DISTINCT recordId) AS distinctRecords,
       sum(imdbVotes)::BIGINT AS totalVotes
FROM kept_ratings
WHERE exportedAt < TIMESTAMP '2026-04-01' OR fileYear IN (2024, 2025)
GROUP BY ALL
