WITH splits AS (
    SELECT ad_id, count(*) OVER (PARTITION BY ad_id) AS windows, row_number() OVER ad AS k,
           lead(window_no) OVER ad AS change_window,
           avg(score_sum / 50) OVER (ad ROWS UNBOUNDED PRECEDING) AS avg_before,
           avg(score_sum / 50) OVER (ad ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               AS avg_after
    FROM $archive_windows
    WHERE isfinite(score_sum)
    WINDOW ad AS (PARTITION BY ad_id ORDER BY window_no)
), best AS (
    SELECT *, k * (windows - k) / windows * pow(avg_before - avg_after, 2) AS gain
    FROM splits
    QUALIFY gain >= max(gain) OVER (PARTITION BY ad_id) - 0.000001
)
SELECT ad_id, windows, change_window, avg_before, avg_after
FROM best
QUALIFY k = min(k) OVER (PARTITION BY ad_id)
