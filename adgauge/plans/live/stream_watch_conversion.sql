WITH actions AS (
    SELECT * FROM $topic_events WHERE plausible AND attr <> ''
), outcomes AS (
    SELECT ad_id, EXISTS (
               SELECT * FROM actions AS c
               WHERE c.is_click AND c.attr = w.attr AND c.ad_id = w.ad_id
                 AND epoch_us(c.arrived_at) - epoch_us(w.arrived_at) BETWEEN 0 AND 600000000
           ) AS converts
    FROM actions AS w
    WHERE NOT is_click
)
SELECT ad_id, count(*) AS watches, count(*) FILTER (converts) AS converted,
       converted / watches AS conversion_rate
FROM outcomes
GROUP BY ad_id
