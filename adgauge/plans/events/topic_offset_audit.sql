WITH positions AS (
    SELECT shard_no, msg_offset, count(*) AS deliveries,
           coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY shard_no ORDER BY msg_offset)
                    - 1, 0) AS missing
    FROM ad_messages
    GROUP BY shard_no, msg_offset
)
SELECT shard_no, sum(deliveries)::BIGINT AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       messages - count(*) AS redelivered, count(*) FILTER (missing > 0) AS gaps,
       sum(missing)::BIGINT AS missing_offsets, max(missing) AS longest_gap
FROM positions
GROUP BY shard_no
