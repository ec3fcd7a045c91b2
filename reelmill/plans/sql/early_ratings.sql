SELECT * FROM kept_ratings WHERE exportedAt < TIMESTAMP '2026-04-01'
