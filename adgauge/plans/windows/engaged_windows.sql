SELECT ad_id, window_no, category, avg_score, max_event_ms FROM $archive_windows WHERE engaged
