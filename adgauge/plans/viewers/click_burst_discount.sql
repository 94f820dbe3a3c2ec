WITH marked AS (
    SELECT *, is_click AND coalesce(event_ms::HUGEINT - lag(event_ms) OVER own <= 10000, false)
                  AS burst
    FROM $viewer_actions
    WINDOW own AS (PARTITION BY attr, ad_id, is_click ORDER BY event_ms, seq)
)
SELECT ad_id, count(*) AS events, count(*) FILTER (is_click) AS clicks,
       count(*) FILTER (burst) AS burst_clicks,
       count(DISTINCT attr) FILTER (burst) AS burst_viewers, avg(score) AS avg_score,
       avg(score) FILTER (NOT burst) AS discounted_avg_score
FROM marked
GROUP BY ad_id
HAVING burst_clicks > 0
