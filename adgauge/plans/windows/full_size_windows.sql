SELECT ad_id, (event_no - 1) // 300000 AS window_no, count(*) AS event_count,
       event_count = 300000 AS complete, min(seq) AS first_seq, max(seq) AS last_seq,
       last(category ORDER BY seq) AS category, greatest(max(event_ms), 0) AS max_event_ms,
       (sum(score) / event_count)::FLOAT AS avg_score, complete AND $is_engaged AS reported
FROM $numbered_archive
GROUP BY ad_id, window_no
