SELECT partition_no, record_offset, booking_id, correlation_id,
    if(in_time, outcome, 'expired') AS outcome, if(in_time, later.status, NULL) AS status,
    epoch_ms(if(in_time, later.ms, ms + 300000)) AS closed_at
FROM (SELECT *, later.ms - ms <= 300000 AS in_time FROM requests)
WHERE in_time OR now_ms - ms > 300000
