WITH acks AS (
    SELECT *, CAST(epoch_ms(epoch_ms(acked_at)) AS DATE) AS ack_day,
        count(error_name) OVER (PARTITION BY topic, ack_day, error_name) AS alike
    FROM (SELECT DISTINCT * FROM send_acks)
)
SELECT topic, ack_day, count(*) AS reports, count(error_name) AS failed,
    count(error_name) / count(*) AS failure_share,
    first(error_name ORDER BY alike DESC, error_name) AS top_error,
    count(DISTINCT partition_no || ':' || record_offset) FILTER (error_name IS NULL AND ms IS NULL)
        AS lost
FROM acks
LEFT JOIN (FROM sent_bookings UNION ALL FROM sent_confirmations)
    USING (topic, partition_no, record_offset)
GROUP BY ALL
