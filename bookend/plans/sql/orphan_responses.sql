SELECT partition_no, record_offset, record_ts, booking_id, status,
    CASE WHEN booking_id IS NULL THEN 'null_key'
         WHEN first_turn IS NULL THEN 'unknown'
         WHEN first_turn > turn THEN 'early'
         ELSE 'repeated' END AS reason
FROM responses
LEFT JOIN (SELECT booking_id, min(turn) AS first_turn FROM requests GROUP BY ALL) USING (booking_id)
WHERE outcome = 'orphan'
