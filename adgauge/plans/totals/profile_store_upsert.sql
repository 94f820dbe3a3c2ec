WITH parts AS (
    SELECT ad_id, category, [0, profile_id, pos] AS place, score_sum, event_count
    FROM $profile_flatten
    UNION ALL
    SELECT ad_id, category, [1, seq, 0], points, 1 FROM $archive_events
), times AS (
    SELECT ad_id, greatest(max(event_ms), 0) AS max_event_ms
    FROM (SELECT ad_id, event_ms FROM ad_events
          UNION ALL
          SELECT ad_id, max_event_ms FROM stored_profiles)
    GROUP BY ad_id
)
SELECT ad_id, category,
       (row_number() OVER (PARTITION BY ad_id ORDER BY min(place)) - 1)::INT AS pos,
       coalesce(sum(score_sum), 0)::BIGINT AS score_sum,
       coalesce(sum(event_count), 0)::BIGINT AS event_count, max_event_ms,
       CASE WHEN max(place[1]) = 0 THEN 'kept' WHEN min(place[1]) = 1 THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM parts JOIN times USING (ad_id)
GROUP BY ad_id, category, max_event_ms
