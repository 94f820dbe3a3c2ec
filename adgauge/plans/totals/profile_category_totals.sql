SELECT category, first(ad_id ORDER BY profile_id) AS first_ad_id,
       coalesce(sum(score_sum), 0)::BIGINT AS score_sum,
       coalesce(sum(event_count), 0)::BIGINT AS event_count, max(max_event_ms) AS max_event_ms
FROM $profile_flatten
GROUP BY category
