SELECT ad_id, count(*) FILTER (NOT is_click) AS watches,
       count(*) FILTER (watched >= 0.25) AS reached_25,
       count(*) FILTER (watched >= 0.5) AS reached_50,
       count(*) FILTER (watched >= 0.75) AS reached_75,
       count(*) FILTER (watched >= 1) AS completed, count(*) FILTER (is_click) AS clicks,
       (list(watched ORDER BY watched) FILTER (NOT is_click))[(watches + 1) // 2] AS median_watched,
       clicks / nullif(watches, 0) AS clicks_per_watch
FROM $archive_events
WHERE plausible AND ad_id IS NOT NULL
GROUP BY ad_id
