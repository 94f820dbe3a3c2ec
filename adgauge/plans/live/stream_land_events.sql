WITH kept AS (
    SELECT seq, shard_no, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date
    FROM ad_messages
    QUALIFY seq = min(seq) OVER (PARTITION BY shard_no, msg_offset)
)
SELECT kept.arrival_date, kept.shard_no, count(ad_id) AS events, count(*) - events AS rejects,
       count(*) FILTER (is_click) AS clicks, count(DISTINCT ad_id) AS ads,
       min(event_ms) AS min_event_ms, max(event_ms) AS max_event_ms
FROM kept LEFT JOIN $topic_events USING (seq)
GROUP BY kept.arrival_date, kept.shard_no
