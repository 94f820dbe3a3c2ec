SELECT seq, shard_no, msg_offset, payload, field_count, reject_reason
FROM $parsed_messages
WHERE reject_reason IS NOT NULL
