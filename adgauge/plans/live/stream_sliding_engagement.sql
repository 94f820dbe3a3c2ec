SELECT (event_ms // 900000 - age) * 900000 AS window_start_ms, category, count(*) AS events,
       count(*) FILTER (is_click) AS clicks, avg(score) AS avg_score
FROM $topic_events, range(4) AS ages(age)
WHERE plausible AND event_ms BETWEEN arrival_ms - 600000 AND arrival_ms + 600000
GROUP BY window_start_ms, category
