-- Each click and watch once, if its ad, viewer and time are known.
SELECT DISTINCT *
FROM $archive_events
WHERE plausible AND ad_id IS NOT NULL AND attr <> '' AND event_ms IS NOT NULL
