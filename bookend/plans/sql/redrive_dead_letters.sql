WITH mended AS (
    SELECT *,
        try_cast(text AS JSON) AS whole,
        if(json_array_length(whole) = 1, whole -> 0, body) AS inner_body,
        inner_body ->> 'eventTime' AS time_text,
        upper(trim(inner_body ->> 'status', ' ')) AS new_status
    FROM inputs WHERE reason IS NOT NULL
)
SELECT topic, partition_no, record_offset, record_ts, key_text,
    if(is_request,
       json_object('eventTime', try_cast(time_text AS BIGINT),
                   'paymentUID', inner_body ->> 'paymentUID',
                   'correlationId', inner_body ->> 'correlationId',
                   'payload', inner_body ->> 'payload'),
       json_object('bookingRequestId', inner_body ->> 'bookingRequestId',
                   'status', new_status,
                   'payload', inner_body ->> 'payload'))::TEXT AS repaired_value
FROM mended
WHERE json_type(inner_body) = 'OBJECT'
    AND regexp_full_match(coalesce(time_text, '0'), '[0-9]{1,18}')
    AND coalesce(new_status, 'FAIL') IN ('SUCCESS', 'FAIL')
