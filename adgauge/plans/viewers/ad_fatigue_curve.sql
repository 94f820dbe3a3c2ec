WITH exposures AS (
    SELECT *, row_number() OVER (PARTITION BY attr, ad_id ORDER BY event_ms, seq) AS exposure_no
    FROM $viewer_actions
    WHERE NOT is_click
)
SELECT category, exposure_no, count(*) AS watches, count(*) FILTER (watched = 1) AS completed,
       avg(score) AS avg_watched
FROM exposures
GROUP BY category, exposure_no
