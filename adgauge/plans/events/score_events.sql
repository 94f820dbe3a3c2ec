SELECT seq, ad_id, is_click, score, points FROM $archive_events
