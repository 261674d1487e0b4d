WITH seen AS (
    SELECT booking_request_id AS booking_id, 'sent' AS seen_as
    FROM sent_bookings WHERE reason IS NULL AND booking_request_id IS NOT NULL
    UNION ALL
    SELECT coalesce(key_text, 'null') || '-b', 'confirmed'
    FROM sent_confirmations WHERE reason IS NULL
    UNION ALL
    SELECT key_text, 'stored' FROM store_changes
    GROUP BY key_text, partition_no HAVING arg_max(record_value IS NOT NULL, record_offset)
)
SELECT booking_id, count(*) FILTER (seen_as = 'sent') AS sent,
    count(*) FILTER (seen_as = 'confirmed') AS confirmed, bool_or(seen_as = 'stored') AS is_stored,
    sent - confirmed - is_stored::INT AS difference,
    ['excess', 'balanced', 'unaccounted'][sign(difference) + 2] AS verdict
FROM seen GROUP BY booking_id
