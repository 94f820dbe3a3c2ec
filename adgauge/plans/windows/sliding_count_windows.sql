WITH latest AS (
    SELECT ad_id, event_no, count(*) OVER recent AS event_count, seq AS last_seq, category,
           (sum(score) OVER recent / event_count)::FLOAT AS avg_score
    FROM $numbered_archive
    WINDOW recent AS (PARTITION BY ad_id ORDER BY event_no ROWS 49 PRECEDING)
)
SELECT *, $is_engaged AS engaged FROM latest WHERE event_no % 10 = 0
