WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS taken FROM inputs WHERE body IS NOT NULL
)
SELECT topic, member.key AS field_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
         WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(member.type) END AS json_type,
    count(*) AS records, count(*) / max(taken) AS record_share,
    min(record_ts) AS first_seen, max(record_ts) AS last_seen,
    if(is_request, field_name IN ('eventTime', 'paymentUID', 'correlationId', 'payload'),
       field_name IN ('bookingRequestId', 'status', 'payload')) AS in_schema
FROM objects, json_each(body) member GROUP BY ALL
