SELECT *, count(*) OVER same_event AS copies
FROM (SELECT * REPLACE (coalesce(watched, -1)::FLOAT AS watched) FROM ad_events)
WINDOW same_event AS (PARTITION BY event_ms, ad_id, category, attr, watched)
QUALIFY row_number() OVER (same_event ORDER BY seq) = 1
