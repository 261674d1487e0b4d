WITH RECURSIVE uses AS (
    SELECT DISTINCT booking_id, correlation_id FROM requests WHERE correlation_id <> ''
),
reach (booking_id, other) AS (
    SELECT booking_id, booking_id FROM uses
    UNION
    SELECT reach.booking_id, b.booking_id
    FROM reach JOIN uses a ON a.booking_id = other JOIN uses b USING (correlation_id)
)
SELECT booking_id, min(other) AS group_id, count(*) AS group_size
FROM reach GROUP BY ALL HAVING group_size > 1
