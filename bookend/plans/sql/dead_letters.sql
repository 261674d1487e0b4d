SELECT topic, partition_no, record_offset, record_ts, key_text,
    lower(hex(record_value)) AS value_hex, reason
FROM inputs WHERE reason IS NOT NULL
