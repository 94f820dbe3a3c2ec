WITH profiled AS (
    SELECT *, arrival_ms // 60000 AS minute,
           greatest(max(event_ms) OVER (PARTITION BY arrival_ms // 60000), 0) AS profile_ms
    FROM $topic_events
)
SELECT category, sum(points)::BIGINT AS score_sum, count(*) AS event_count,
       count(DISTINCT minute) AS profiles, max(profile_ms) AS max_event_ms,
       arg_min(ad_id, seq) AS first_ad_id
FROM profiled
GROUP BY category
