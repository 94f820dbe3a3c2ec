WITH baselines AS (
    SELECT ad_id, avg(score) AS baseline
    FROM $archive_events
    WHERE plausible
    GROUP BY ad_id
    HAVING count(*) >= 50
)
SELECT ad_id, window_no, last_seq, score_sum / 50 AS avg_score, baseline,
       coalesce(score_sum / 50 < baseline / 2, false) AS alert
FROM $topic_windows LEFT JOIN baselines USING (ad_id)
