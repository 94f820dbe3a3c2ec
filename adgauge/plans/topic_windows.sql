-- The topic's complete windows of 50 events.
SELECT ad_id, (event_no - 1) // 50 AS window_no,
       greatest(max(event_ms), 0) AS max_event_ms, last(category ORDER BY seq) AS category,
       sum(score) AS score_sum, min(seq) AS first_seq, max(seq) AS last_seq,
       first(arrived_at ORDER BY seq) AS opened_at, last(arrived_at ORDER BY seq) AS closed_at,
       (score_sum / 50)::FLOAT AS avg_score, $is_engaged AS engaged
FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY seq) AS event_no FROM $topic_events)
GROUP BY ad_id, window_no
HAVING count(*) = 50
