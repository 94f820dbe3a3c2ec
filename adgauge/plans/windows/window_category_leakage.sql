SELECT w.category AS window_category, e.category AS event_category, count(*) AS events,
       count(*) FILTER (is_click) AS clicks, count(DISTINCT (w.ad_id, w.window_no)) AS windows
FROM $numbered_archive AS e
JOIN $archive_windows AS w ON w.ad_id = e.ad_id AND w.window_no = (e.event_no - 1) // 50
WHERE w.engaged
GROUP BY w.category, e.category
