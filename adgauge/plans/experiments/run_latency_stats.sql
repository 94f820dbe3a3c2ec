WITH sorted AS (
    SELECT run_id, count(latency_ms) AS n, count(*) FILTER (latency_ms < 0) AS negative_lines,
           list(latency_ms ORDER BY latency_ms) AS latencies
    FROM job_runs LEFT JOIN $usable_lines USING (run_id)
    GROUP BY run_id
)
SELECT run_id, n AS line_count, negative_lines, latencies[1] AS min_ms,
       latencies[(50 * n + 99) // 100] AS p50_ms, latencies[(95 * n + 99) // 100] AS p95_ms,
       latencies[(99 * n + 99) // 100] AS p99_ms, latencies[n] AS max_ms
FROM sorted
