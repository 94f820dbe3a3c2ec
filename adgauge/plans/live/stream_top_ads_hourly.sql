WITH totals AS (
    SELECT to_timestamp(arrival_ms // 3600000 * 3600) AS hour_start, ad_id, count(*) AS events,
           sum(score) AS score_sum
    FROM $topic_events
    WHERE plausible
    GROUP BY hour_start, ad_id
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY score_sum DESC, ad_id))::INT AS place,
       ad_id, events, score_sum
FROM totals
QUALIFY place <= 5
