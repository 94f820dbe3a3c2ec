-- The well-formed lines of known runs, with their run's settings.
SELECT *, epoch_us(emitted_ts) // 1000000 AS second
FROM $report_ingest JOIN job_runs USING (run_id)
WHERE reject_reason IS NULL
