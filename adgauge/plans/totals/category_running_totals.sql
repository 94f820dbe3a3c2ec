SELECT summary_id, category, first_value(ad_id) OVER so_far AS first_ad_id,
       sum(score_sum) OVER so_far AS score_sum,
       (sum(event_count) OVER so_far)::BIGINT AS event_count,
       max(max_event_ms) OVER so_far AS max_event_ms
FROM $summable_summaries
WINDOW so_far AS (PARTITION BY category ORDER BY summary_id)
