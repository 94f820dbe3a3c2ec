WITH lags AS (
    SELECT arrival_date, max(event_ms) OVER (ORDER BY seq) - event_ms AS lag_ms
    FROM $archive_events
    WHERE event_ms BETWEEN 0 AND arrival_ms
)
SELECT arrival_date, allowance_ms, count(*) AS events,
       count(*) FILTER (lag_ms > allowance_ms) AS late_events
FROM lags, unnest([0, 1000, 60000, 600000, 3600000, 86400000]::BIGINT[]) AS a(allowance_ms)
GROUP BY arrival_date, allowance_ms
