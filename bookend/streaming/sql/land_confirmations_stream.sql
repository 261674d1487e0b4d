SELECT partition_no, record_offset, c.record_ts, key_text AS payment_uid, event_time,
    correlation_id, payload, status
FROM confirmation_feed JOIN sent_confirmations c USING (partition_no, record_offset)
WHERE reason IS NULL
