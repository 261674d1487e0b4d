SELECT topic, epoch_ms(hour_no * 3600000) AS hour_start, count(*) AS records,
    count(reason) AS invalid_records, count(*) - count(key_text) AS null_keys,
    sum(bytes)::BIGINT AS value_bytes, max(bytes) AS max_value_bytes
FROM inputs GROUP BY ALL
