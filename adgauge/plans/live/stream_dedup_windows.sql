WITH fresh AS (
    SELECT *
    FROM $topic_events
    WINDOW same AS (PARTITION BY payload ORDER BY arrived_at, seq)
    QUALIFY coalesce(epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER same) > 600000000, true)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY arrived_at, seq) AS event_no FROM fresh
)
SELECT ad_id, (event_no - 1) // 50 AS window_no, arg_max(seq, event_no) AS last_seq,
       arg_max(category, event_no) AS category, (sum(score) / 50)::FLOAT AS avg_score,
       greatest(max(event_ms), 0) AS max_event_ms
FROM numbered
GROUP BY ad_id, window_no
HAVING count(*) = 50 AND $is_engaged
