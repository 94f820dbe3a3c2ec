SELECT DISTINCT summary_id,
       try_cast(epoch_us(closed_at) // 1000 - max_event_ms::HUGEINT AS BIGINT) AS latency_ms,
       category, (score_sum / event_count)::FLOAT AS avg_score,
       strftime(closed_at AT TIME ZONE 'UTC', '%H:%M:%S') AS emitted_at
FROM past_summaries
WHERE event_count >= 1 AND $is_engaged
