WITH placed AS (
    SELECT *, coalesce(record_offset >= next_offset, true) AS is_new
    FROM valid_inputs
    LEFT JOIN (FROM positions WHERE consumer_group = 'correlator') USING (topic, partition_no)
),
linked AS (
    SELECT *, lag(placed) OVER (PARTITION BY booking_id ORDER BY is_new, turn) AS earlier
    FROM placed
)
SELECT topic, partition_no, record_offset, booking_id,
    if(is_request, 'forwarded', if(earlier.is_request, 'matched', 'orphan')) AS outcome,
    if(is_request, correlation_id, earlier.correlation_id) AS correlation_id
FROM linked WHERE is_new
