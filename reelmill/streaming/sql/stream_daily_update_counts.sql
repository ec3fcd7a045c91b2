SELECT changed_at::DATE AS changeDay, count(*) AS updates,
       count(*) FILTER (coalesce(trim(title, ' '), '') = '') AS withoutTitle,
       count(*) FILTER (landed_at > changed_at + INTERVAL 24 HOURS) AS lateUpdates,
       max(landed_at) AS lastLandedAt
FROM (SELECT DISTINCT * FROM title_updates)
GROUP BY ALL
