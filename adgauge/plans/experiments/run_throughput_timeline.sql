WITH lines AS (
    SELECT *, (second - epoch_us(started_at) // 1000000) // 60 AS minute_no FROM $usable_lines
), minutes AS (
    SELECT run_id, window_size, unnest(range(max(minute_no) + 1)) AS minute_no
    FROM lines
    GROUP BY run_id, window_size
)
SELECT run_id, minute_no::INT AS minute_no, count(latency_ms) AS line_count,
       line_count * window_size AS reported_events,
       (sum(reported_events) OVER (PARTITION BY run_id ORDER BY minute_no))::BIGINT
           AS cumulative_events,
       list(latency_ms ORDER BY latency_ms)[(line_count + 1) // 2] AS p50_ms
FROM minutes LEFT JOIN lines USING (run_id, window_size, minute_no)
GROUP BY run_id, window_size, minute_no
