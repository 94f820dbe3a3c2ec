SELECT arrival_date, count(*) AS row_count, count(*) - count(DISTINCT seq) AS repeated_rows,
       count(*) FILTER (ad_id IS NULL OR ad_id = '') AS no_ad,
       count(*) FILTER (category IS NULL OR category = '') AS no_category,
       count(*) FILTER (attr IS NULL OR attr = '') AS no_viewer,
       count(*) FILTER (ad_id LIKE ' %' OR ad_id LIKE '% ') AS padded_ad,
       count(*) FILTER (NOT isfinite(watched)) AS nonfinite_watched,
       count(*) FILTER (isfinite(watched) AND NOT plausible) AS out_of_range_watched,
       count(*) FILTER (event_ms IS NULL) AS no_time,
       count(*) FILTER (event_ms > arrival_ms) AS future_time,
       count(*) FILTER (event_ms < arrival_ms - 86400000) AS stale_time
FROM $archive_events
GROUP BY arrival_date
