WITH split AS (
    SELECT line_id, run_id, epoch_us(started_at) // 1000000 AS start,
           string_split(line_text[2:-2], ',') AS fields,
           CASE WHEN NOT coalesce(regexp_full_match(line_text,
                         '\(-?[0-9]{1,18},[^,]*,([0-9]+\.[0-9]+(E-?[0-9]+)?|Infinity),'
                         || '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\)'), false) THEN 'malformed'
                WHEN started_at IS NULL THEN 'unknown_run' END AS reject_reason
    FROM report_lines LEFT JOIN job_runs USING (run_id)
), kept AS (
    SELECT * REPLACE (if(reject_reason IS NULL, fields, NULL) AS fields) FROM split
)
SELECT line_id, run_id, reject_reason, fields[1]::BIGINT AS latency_ms, fields[2] AS category,
       fields[3]::FLOAT AS avg_score,
       to_timestamp(start + (epoch(fields[4]::TIME)::BIGINT - start % 86400 + 86400) % 86400)
           AS emitted_ts
FROM kept
