SELECT ad_id, count(*) AS events, count(*) FILTER (msg_key IS NULL) AS unkeyed_events,
       count(*) FILTER (msg_key <> ad_id) AS miskeyed_events, count(DISTINCT shard_no) AS shards,
       count(*) - max(in_shard) AS events_off_main_shard
FROM (SELECT *, count(*) OVER (PARTITION BY ad_id, shard_no) AS in_shard FROM $topic_events)
GROUP BY ad_id
