SELECT topic, partition_no,
    lag(record_offset) OVER log + 1 AS first_missing, record_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_offsets,
    lag(record_ts) OVER log AS before_ts, record_ts AS after_ts
FROM records WHERE topic <> 'correlation-store-changelog'
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing_offsets > 0
