WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY event_ms NULLS FIRST, seq) AS event_no
    FROM $archive_events
), by_time AS (
    SELECT ad_id, (event_no - 1) // 50 AS window_no, (sum(score) / 50)::FLOAT AS avg_score,
           $is_engaged AS engaged
    FROM numbered
    GROUP BY ad_id, window_no
)
SELECT ad_id, window_no, by_arrival.avg_score AS arrival_avg, by_time.avg_score AS event_time_avg,
       by_arrival.engaged <> by_time.engaged AS verdict_changed
FROM $archive_windows AS by_arrival JOIN by_time USING (ad_id, window_no)
