WITH pooled AS (
    SELECT run_id, latency_ms,
           unnest(['window_size', 'source_tasks', 'window_tasks', 'checkpoint_ms', 'state_store'])
               AS setting,
           unnest([window_size::VARCHAR, source_tasks::VARCHAR, window_tasks::VARCHAR,
                   checkpoint_ms::VARCHAR, state_store]) AS setting_value
    FROM $usable_lines
)
SELECT setting, setting_value, count(DISTINCT run_id) AS runs, count(*) AS line_count,
       list(latency_ms ORDER BY latency_ms)[(50 * line_count + 99) // 100] AS p50_ms,
       list(latency_ms ORDER BY latency_ms)[(99 * line_count + 99) // 100] AS p99_ms
FROM pooled
GROUP BY setting, setting_value
