WITH per_partition AS (
    FROM store_changes WHERE reason IS NULL OR record_value IS NULL
    QUALIFY record_offset = max(record_offset) OVER (PARTITION BY key_text, partition_no)
)
SELECT key_text AS booking_id, event_time, payment_uid, correlation_id, payload,
    record_value[1:8]::BIT::BIGINT AS stored_at
FROM per_partition
QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY ms DESC, partition_no DESC) = 1
    AND reason IS NULL
