WITH RECURSIVE uses AS (
    SELECT DISTINCT booking_id, correlation_id FROM requests WHERE correlation_id <> ''
),
misrouted AS (
    SELECT unnest([key_text, booking_request_id]) AS booking_id
    FROM responses WHERE key_text <> booking_request_id
),
reach (booking_id, hops, nearest_suspect) USING KEY (booking_id) AS (
    SELECT DISTINCT booking_id, 0, booking_id FROM misrouted SEMI JOIN requests USING (booking_id)
    UNION ALL
    SELECT b.booking_id, min(hops) + 1, min(nearest_suspect)
    FROM reach JOIN uses a USING (booking_id) JOIN uses b USING (correlation_id)
    WHERE b.booking_id NOT IN (SELECT booking_id FROM recurring.reach)
    GROUP BY b.booking_id
)
FROM reach
