SELECT topic, partition_no, min(record_offset) AS first_offset,
    max(record_offset) + 1 AS next_offset, count(*) AS records,
    arg_max(record_ts, record_offset) AS last_record_ts
FROM inputs GROUP BY ALL
