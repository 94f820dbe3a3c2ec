SELECT ad_id, window_no, max_event_ms, category, score_sum, 50::BIGINT AS event_count,
       first_seq, last_seq, opened_at AS first_arrived_at, closed_at AS last_arrived_at
FROM $topic_windows
