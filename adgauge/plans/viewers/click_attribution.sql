WITH actions AS $viewer_actions
SELECT c.seq AS click_seq, c.ad_id, c.attr, w.seq AS watch_seq, w.watched,
       c.event_ms - w.event_ms AS gap_ms
FROM actions AS c
LEFT JOIN (SELECT * FROM actions WHERE NOT is_click) AS w
       ON w.attr = c.attr AND w.ad_id = c.ad_id
      AND w.event_ms BETWEEN c.event_ms::HUGEINT - 600000 AND c.event_ms
WHERE c.is_click
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY w.event_ms DESC, w.seq DESC) = 1
