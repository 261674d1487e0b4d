SELECT booking_id, correlation_id, now_ms - ms AS waited_ms,
    (SELECT count(*) FROM requests attempt
     WHERE attempt.booking_id = q.booking_id AND attempt.turn > coalesce(answered_turn, 0))
        AS unanswered_attempts,
    out_value
FROM requests q
LEFT JOIN (SELECT booking_id, max(turn) AS answered_turn FROM responses GROUP BY ALL)
    USING (booking_id)
WHERE outcome = 'pending' AND waited_ms > 3600000
