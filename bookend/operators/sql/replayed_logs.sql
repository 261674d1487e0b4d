-- The captured topics, decoded and put in replay order.
-- DuckDB reads JSON a little differently from the jobs: it refuses text after the object, accepts
-- trailing commas, and takes the first of a repeated name. Logs with such values will differ.
WITH captured AS (
    FROM posting_requests UNION FROM booking_responses UNION FROM booking_inbox
    UNION FROM confirmation_feed UNION FROM store_changelog
),
bodies AS (
    SELECT *,
        try(decode(if(topic = 'correlation-store-changelog', record_value[9:], record_value)))
            AS text,
        try_cast(if(starts_with(ltrim(text, e' \t\r\n'), '{'), text, NULL) AS JSON) AS body
    FROM captured
),
records AS (
    SELECT topic, partition_no, record_offset, record_value, headers, text, body,
        epoch_ms(record_ts) AS ms,
        epoch_ms(ms) AS record_ts,
        ms // 3600000 AS hour_no,
        CAST(epoch_ms(ms) AS DATE) AS utc_day,
        decode(record_key) AS key_text,
        coalesce(octet_length(record_value), 0) AS bytes,
        decode([h.header_value FOR h IN headers IF h.header_key = 'trace'][-1]) AS trace,
        coalesce(decode([h.header_value FOR h IN headers IF h.header_key = 'producer'][-1]),
                 'unknown') AS producer,
        try_cast(body ->> 'eventTime' AS BIGINT) AS event_time,
        body ->> 'paymentUID' AS payment_uid,
        body ->> 'correlationId' AS correlation_id,
        body ->> 'bookingRequestId' AS booking_request_id,
        body ->> 'status' AS status,
        body ->> 'payload' AS payload,
        topic = 'orchestrator.posting.request' AS is_request,
        topic = 'booking.posting.response' AS is_response,
        CASE WHEN record_value IS NULL OR trim(text, e' \t\r\n') = '' THEN 'empty'
             WHEN body IS NULL THEN 'malformed'
             WHEN json_type(body, 'eventTime') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                 OR ((body ->> 'eventTime') IS NOT NULL AND event_time IS NULL)
                 OR status NOT IN ('SUCCESS', 'FAIL') THEN 'bad_field' END AS reason
    FROM bodies
),
inputs AS (FROM records WHERE is_request OR is_response),
sent_bookings AS (FROM records WHERE topic = 'posting.booking.request'),
sent_confirmations AS (FROM records WHERE topic = 'posting.orchestrator.response'),
store_changes AS (FROM records WHERE topic = 'correlation-store-changelog'),
valid_inputs AS (
    SELECT * EXCLUDE (record_value, headers, text, body, reason),
        if(is_request, coalesce(payment_uid, 'null') || '-b', key_text) AS booking_id,
        row_number() OVER (ORDER BY ms, is_response, partition_no, record_offset) AS turn,
        max(ms) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) - ms > 600000
            AS is_late
    FROM inputs WHERE reason IS NULL
),
neighbours AS (
    SELECT *, lag(valid_inputs) OVER booking AS earlier, lead(valid_inputs) OVER booking AS later,
        max(ms) OVER () AS now_ms
    FROM valid_inputs WINDOW booking AS (PARTITION BY booking_id ORDER BY turn)
),
replayed AS (
    SELECT *,
        CASE WHEN is_response THEN if(earlier.is_request, 'matched', 'orphan')
             WHEN later.is_response THEN 'confirmed'
             WHEN later.is_request THEN 'superseded'
             ELSE 'pending' END AS outcome
    FROM neighbours
),
requests AS (
    SELECT *,
        'Booking request for ' || coalesce(payment_uid, 'null') AS out_payload,
        json_object('bookingRequestId', booking_id, 'payload', out_payload)::TEXT AS out_value
    FROM replayed WHERE is_request
),
responses AS (FROM replayed WHERE is_response),
matches AS (
    SELECT *,
        ms - earlier.ms AS latency_ms,
        'Posting complted for ' || coalesce(earlier.payment_uid, 'null') AS out_payload,
        json_object('eventTime', ms, 'correlationId', earlier.correlation_id,
                    'payload', out_payload, 'status', status)::TEXT AS out_value
    FROM replayed WHERE outcome = 'matched'
),
commits AS (
    SELECT DISTINCT * REPLACE (epoch_ms(epoch_ms(committed_at)) AS committed_at) FROM offset_commits
),
positions AS (
    SELECT consumer_group, topic, partition_no,
        last(next_offset ORDER BY committed_at, next_offset) AS next_offset
    FROM commits GROUP BY ALL
)
