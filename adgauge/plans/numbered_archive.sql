-- The archive's events with their position within their ad, from 1.
SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY seq) AS event_no
FROM $archive_events
WHERE ad_id IS NOT NULL
