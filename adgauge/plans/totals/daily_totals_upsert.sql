WITH dated AS (
    SELECT *, DATE '1970-01-01' + (event_ms // 86400000)::INT AS event_date,
           min(arrival_date) OVER (PARTITION BY event_ms // 86400000, ad_id) AS first_load
    FROM $archive_events
    WHERE plausible AND ad_id IS NOT NULL
      AND event_ms >= 0 AND event_ms < epoch_ms(TIMESTAMP '2100-01-01')
)
SELECT event_date, ad_id, count(*) AS events, count(*) FILTER (is_click) AS clicks,
       sum(score) AS score_sum, first_load, max(arrival_date) AS last_load,
       count(*) FILTER (arrival_date > first_load) AS restated_events
FROM dated
GROUP BY event_date, ad_id, first_load
