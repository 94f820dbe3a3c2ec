WITH lines AS $usable_lines,
medians AS (
    SELECT run_id, list(latency_ms ORDER BY latency_ms)[(count(*) + 1) // 2] AS median_ms
    FROM lines
    GROUP BY run_id
), pauses AS (
    SELECT run_id, second, lag(second) OVER (PARTITION BY run_id ORDER BY second) AS earlier,
           max(latency_ms) AS resume_latency_ms
    FROM lines
    GROUP BY run_id, second
    QUALIFY second - earlier >= 30
)
SELECT run_id, to_timestamp(earlier) AS stalled_at, second - earlier AS stall_seconds,
       resume_latency_ms,
       (SELECT min(l.second) FROM lines AS l
        WHERE l.run_id = p.run_id AND l.second >= p.second AND l.latency_ms <= median_ms) - second
           AS recovery_seconds
FROM pauses AS p JOIN medians USING (run_id)
