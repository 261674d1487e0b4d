WITH pairs AS (
    SELECT r.partition_no AS response_partition, r.record_offset AS response_offset,
        q.partition_no AS request_partition, q.record_offset AS request_offset,
        q.turn, q.booking_id, r.key_text, r.booking_request_id
    FROM (FROM responses ANTI JOIN requests USING (booking_id)) r
    JOIN requests q ON q.ms BETWEEN r.ms - 3600000 AND r.ms AND q.outcome <> 'confirmed'
),
ranked AS (
    SELECT *,
        CASE WHEN booking_id = booking_request_id THEN 1
             WHEN lower(trim(booking_id, ' ')) = lower(trim(key_text, ' '))
                 AND regexp_replace(booking_id, '[ -~]', '', 'g')
                     = regexp_replace(key_text, '[ -~]', '', 'g') THEN 2
             WHEN booking_id = key_text || '-b' THEN 3
             WHEN list_bool_or([booking_id[:i] = key_text[:i]
                                    AND (booking_id[i + 2:] IN (key_text[i + 1:], key_text[i + 2:])
                                         OR booking_id[i + 1:] = key_text[i + 2:])
                                FOR i IN range(length(key_text) + 1)]) THEN 4 END AS rule_no
    FROM pairs
)
SELECT response_partition, response_offset,
    ['body', 'folded', 'suffix', 'typo'][rule_no] AS match_rule,
    request_partition, request_offset, booking_id
FROM ranked WHERE rule_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_partition, response_offset
                           ORDER BY rule_no, turn DESC) = 1
