SELECT rollup_key, first(ad_id ORDER BY summary_id) AS ad_id,
       first(category ORDER BY summary_id) AS category, count(*) AS windows,
       sum(score_sum) AS score_sum, sum(event_count)::BIGINT AS event_count,
       max(max_event_ms) AS max_event_ms, sum(score_sum) / sum(event_count) AS avg_score
FROM $summable_summaries AS s, unnest(['category', 'ad_id']) AS k(rollup_key)
GROUP BY rollup_key, if(rollup_key = 'category', s.category, s.ad_id)
