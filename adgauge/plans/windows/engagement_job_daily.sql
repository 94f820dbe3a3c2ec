WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY arrival_date, seq) AS event_no
    FROM $archive_events
    WHERE ad_id IS NOT NULL
)
SELECT ad_id, (event_no - 1) // 50 AS window_no,
       min(arrival_date) AS opened_on, max(arrival_date) AS closed_on,
       last(category ORDER BY event_no) AS category, (sum(score) / 50)::FLOAT AS avg_score,
       greatest(max(event_ms), 0) AS max_event_ms
FROM numbered
GROUP BY ad_id, window_no
HAVING count(*) = 50 AND $is_engaged
