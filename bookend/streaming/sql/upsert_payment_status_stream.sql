SELECT key_text AS payment_uid, status, correlation_id, event_time, record_ts AS confirmed_at,
    partition_no, record_offset
FROM sent_confirmations WHERE reason IS NULL AND key_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key_text
                           ORDER BY ms DESC, partition_no DESC, record_offset DESC) = 1
