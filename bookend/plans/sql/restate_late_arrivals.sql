WITH punctual AS (
    SELECT turn,
        CASE WHEN is_response THEN if(lag(is_request) OVER booking, 'matched', 'orphan')
             WHEN lead(is_response) OVER booking THEN 'confirmed'
             WHEN lead(is_request) OVER booking THEN 'superseded'
             ELSE 'pending' END AS first_outcome
    FROM valid_inputs WHERE NOT is_late WINDOW booking AS (PARTITION BY booking_id ORDER BY turn)
)
SELECT topic, partition_no, record_offset, booking_id,
    coalesce(first_outcome, 'absent') AS old_outcome, outcome AS new_outcome
FROM replayed LEFT JOIN punctual USING (turn) WHERE old_outcome <> new_outcome
