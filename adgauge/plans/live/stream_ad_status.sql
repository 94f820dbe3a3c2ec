WITH ads AS (
    SELECT ad_id, count(*) // 50 AS windows, count(*) % 50 AS open_events, max(seq) AS last_seq,
           arg_max(category, seq) AS category
    FROM $topic_events
    GROUP BY ad_id
), verdicts AS (
    SELECT ad_id, count(*) FILTER (engaged) AS engaged_windows,
           arg_max(avg_score, window_no) AS last_avg_score,
           max(window_no + 1) FILTER (engaged) AS engaged_through
    FROM $topic_windows
    GROUP BY ad_id
)
SELECT ad_id, windows, coalesce(engaged_windows, 0) AS engaged_windows, open_events, last_avg_score,
       windows - coalesce(engaged_through, 0) AS low_streak, last_seq, category
FROM ads LEFT JOIN verdicts USING (ad_id)
