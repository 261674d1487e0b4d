SELECT topic, partition_no, record_offset, epoch_ms(epoch_ms(record_ts)) AS record_ts,
    count(*) AS deliveries, decode(record_key) AS key_text,
    octet_length(record_value) AS value_bytes, sha256(record_value) AS value_sha256,
    coalesce(len(headers), 0)::INT AS header_count
FROM (FROM posting_requests UNION ALL FROM booking_responses) GROUP BY ALL
