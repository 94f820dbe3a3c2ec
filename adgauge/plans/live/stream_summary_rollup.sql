SELECT category, count(*) AS windows, sum(score_sum) AS score_sum, count(*) * 50 AS event_count,
       max(max_event_ms) AS max_event_ms, arg_min(ad_id, last_seq) AS first_ad_id
FROM $topic_windows AS w
WHERE engaged AND isfinite(w.score_sum)
GROUP BY category
