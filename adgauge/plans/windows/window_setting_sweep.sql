WITH sizes AS (
    SELECT unnest([10, 50, 1000, 300000]) AS window_size
), windows AS (
    SELECT window_size, ad_id, count(*) AS events, (sum(score) / events)::FLOAT AS avg_score
    FROM $numbered_archive, sizes
    GROUP BY window_size, ad_id, (event_no - 1) // window_size
), judged AS (
    SELECT *, events = window_size AND NOT isnan(avg_score) AND avg_score > threshold AS engaged
    FROM sizes LEFT JOIN windows USING (window_size),
         unnest([0.05, 0.25, 0.5, 1]::DOUBLE[]) AS t(threshold)
)
SELECT window_size, threshold, count(*) FILTER (events = window_size) AS windows,
       count(*) FILTER (engaged) AS engaged_windows,
       count(DISTINCT ad_id) FILTER (engaged) AS engaged_ads,
       coalesce(sum(events) FILTER (events < window_size), 0)::BIGINT AS open_events
FROM judged
GROUP BY window_size, threshold
