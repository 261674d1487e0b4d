WITH arrivals AS (
    SELECT DISTINCT topic, partition_no, record_offset,
        max(arrived_at) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS arrived_at
    FROM record_arrivals
),
answers AS (
    SELECT *, if(is_response, {'p': partition_no, 'o': record_offset, 's': status}, NULL) AS answer
    FROM valid_inputs ASOF LEFT JOIN arrivals USING (topic, partition_no, record_offset)
),
both_ways AS (
    SELECT *, lead(answer) OVER (PARTITION BY booking_id ORDER BY turn) AS replay,
        lead(answer) OVER (PARTITION BY booking_id
            ORDER BY arrived_at NULLS FIRST, is_response, partition_no, record_offset) AS live
    FROM answers
)
SELECT partition_no, record_offset, booking_id, correlation_id,
    CASE WHEN replay IS NULL THEN 'live_only'
         WHEN live IS NULL THEN 'replay_only'
         WHEN live.s IS DISTINCT FROM replay.s THEN 'other_status'
         ELSE 'other_response' END AS difference,
    live.p AS live_partition, live.o AS live_offset, live.s AS live_status,
    replay.p AS replay_partition, replay.o AS replay_offset, replay.s AS replay_status
FROM both_ways WHERE is_request AND live IS DISTINCT FROM replay
