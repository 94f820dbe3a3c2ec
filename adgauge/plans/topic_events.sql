-- The well-formed messages as scored events.
SELECT seq, shard_no, msg_offset, msg_key, payload, arrived_at,
       try_cast(trunc(stamp) AS BIGINT) AS event_ms,
       fields[2] AS ad_id, fields[3] AS category, fields[4] AS attr,
       coalesce(share, -1)::FLOAT AS watched,
       (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
       epoch_us(arrived_at) // 1000 AS arrival_ms,
       watched = -1 AS is_click,
       is_click OR watched BETWEEN 0 AND 1 AS plausible,
       if(is_click, 10, watched::DOUBLE) AS score,
       $event_points AS points
FROM $parsed_messages
WHERE reject_reason IS NULL
