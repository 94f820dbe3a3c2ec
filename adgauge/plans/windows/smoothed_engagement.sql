WITH RECURSIVE means AS MATERIALIZED (
    SELECT ad_id, window_no, score_sum / 50 AS avg_score,
           row_number() OVER (PARTITION BY ad_id ORDER BY window_no) AS step
    FROM $archive_windows
    WHERE isfinite(score_sum)
), smoothed AS (
    SELECT *, avg_score AS smoothed_score FROM means WHERE step = 1
    UNION ALL
    SELECT m.*, 0.2 * m.avg_score + 0.8 * s.smoothed_score
    FROM smoothed AS s JOIN means AS m ON m.ad_id = s.ad_id AND m.step = s.step + 1
)
SELECT ad_id, window_no, avg_score, smoothed_score FROM smoothed
