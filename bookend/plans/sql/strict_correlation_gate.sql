WITH checked AS (
    SELECT topic, partition_no, record_offset,
        CASE WHEN record_value IS NULL THEN 'null_value' WHEN outcome = 'orphan' THEN 'orphan' END
            AS cause,
        count(cause) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS fatal_so_far
    FROM inputs LEFT JOIN responses USING (topic, partition_no, record_offset)
)
SELECT topic, partition_no, count(*) AS records, count(cause) AS fatal_records,
    min(record_offset) FILTER (fatal_so_far > 0) AS first_fatal_offset,
    arg_min(cause, record_offset) AS first_cause,
    count(*) FILTER (fatal_so_far = 0) AS safe_records
FROM checked GROUP BY ALL
