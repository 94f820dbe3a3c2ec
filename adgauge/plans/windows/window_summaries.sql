SELECT ad_id, window_no, max_event_ms, category, score_sum, event_count, last_seq, engaged
FROM $archive_windows
