WITH events AS (
    SELECT false AS live, seq, ad_id, category, event_ms, score FROM $archive_events
    UNION ALL
    SELECT true, seq, ad_id, category, event_ms, score FROM $topic_events
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY live, seq) AS event_no
    FROM events
    WHERE ad_id IS NOT NULL
)
SELECT ad_id, (event_no - 1) // 50 AS window_no, count(*) FILTER (NOT live) AS archive_events,
       last(category ORDER BY event_no) AS category, (sum(score) / 50)::FLOAT AS avg_score,
       greatest(max(event_ms), 0) AS max_event_ms
FROM numbered
GROUP BY ad_id, window_no
HAVING count(*) = 50 AND $is_engaged
