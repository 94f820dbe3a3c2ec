-- The archive's rows as scored events.
SELECT *,
       (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
       epoch_us(arrived_at) // 1000 AS arrival_ms,
       coalesce(watched, -1) = -1 AS is_click,
       is_click OR watched BETWEEN 0 AND 1 AS plausible,
       if(is_click, 10, watched::DOUBLE) AS score,
       $event_points AS points
FROM ad_events
