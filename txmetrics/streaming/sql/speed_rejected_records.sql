SELECT partition_id, record_offset, arrived_at, reason, message
FROM topic_rows
WHERE reason IS NOT NULL
