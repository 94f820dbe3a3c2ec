SELECT seq, event_ms, ad_id, category, attr, watched, is_click, arrival_date FROM $topic_events
