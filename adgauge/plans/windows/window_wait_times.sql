WITH waits AS (
    SELECT ad_id, arrival_ms, count(*) OVER own = 50 AS complete,
           max(arrival_ms) OVER own - arrival_ms AS wait_ms
    FROM $numbered_archive
    WINDOW own AS (PARTITION BY ad_id, (event_no - 1) // 50)
)
SELECT ad_id, count(*) FILTER (complete) // 50 AS windows,
       avg(wait_ms) FILTER (complete) AS avg_wait_ms, max(wait_ms) FILTER (complete) AS max_wait_ms,
       count(*) FILTER (NOT complete) AS open_events,
       (SELECT epoch_us(max(arrived_at)) // 1000 FROM ad_events)
           - min(arrival_ms) FILTER (NOT complete) AS open_age_ms
FROM waits
GROUP BY ad_id
