WITH marked AS (
    SELECT *, max(window_no) OVER (PARTITION BY ad_id) AS last_window,
           window_no - row_number() OVER (PARTITION BY ad_id, engaged ORDER BY window_no) AS stretch
    FROM $archive_windows
)
SELECT ad_id, min(window_no) AS first_window, count(*) AS windows, min(first_seq) AS first_seq,
       max(last_seq) AS last_seq, max(window_no) < last_window AS recovered
FROM marked
WHERE NOT engaged
GROUP BY ad_id, stretch, last_window
