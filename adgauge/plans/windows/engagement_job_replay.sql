SELECT ad_id, window_no, epoch_us(closed_at) // 1000 - max_event_ms AS latency_ms,
       category, avg_score, strftime(closed_at AT TIME ZONE 'UTC', '%H:%M:%S') AS emitted_at,
       '(' || concat_ws(',', latency_ms, category, replace(avg_score::VARCHAR, 'inf', 'Infinity'),
                        emitted_at) || ')' AS report_line
FROM $topic_windows
WHERE engaged
