SELECT topic, partition_no, record_offset, sent.record_ts, key_text,
    count(DISTINCT acked_at) AS acks,
    epoch_ms(epoch_ms(min(acked_at))) AS first_acked_at,
    min(epoch_ms(acked_at) - ms) AS ack_delay_ms
FROM (FROM sent_bookings UNION ALL FROM sent_confirmations) sent
LEFT JOIN (FROM send_acks WHERE error_name IS NULL) USING (topic, partition_no, record_offset)
GROUP BY ALL
