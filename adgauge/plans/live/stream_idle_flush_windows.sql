WITH gaps AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER ad > 21600000 AS wakes,
           coalesce(lead(arrival_ms) OVER ad, max(arrival_ms) OVER ()) - arrival_ms > 21600000
               AS falls_idle
    FROM $topic_events
    WINDOW ad AS (PARTITION BY ad_id ORDER BY arrived_at, seq)
), spells AS (
    SELECT *, count(*) FILTER (wakes) OVER (PARTITION BY ad_id ORDER BY arrived_at, seq) AS spell
    FROM gaps
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id, spell ORDER BY arrived_at, seq) AS event_no
    FROM spells
)
SELECT ad_id, arg_min(seq, event_no) AS first_seq, arg_max(seq, event_no) AS last_seq,
       arg_max(category, event_no) AS category, count(*) AS event_count,
       (sum(score) / event_count)::FLOAT AS avg_score,
       if(event_count = 50, 'count', 'idle') AS closed_by
FROM numbered
GROUP BY ad_id, spell, (event_no - 1) // 50
HAVING event_count = 50 OR bool_or(falls_idle)
