WITH loads AS (
    SELECT topic, partition_no, count(*) AS partition_records,
        count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
    FROM inputs GROUP BY topic, partition_no
),
per_key AS (
    SELECT topic, partition_no, key_text, count(*) AS key_records
    FROM inputs WHERE key_text IS NOT NULL GROUP BY ALL
)
SELECT topic, partition_no,
    (row_number() OVER (PARTITION BY topic, partition_no ORDER BY key_records DESC, key_text))::INT
        AS key_rank,
    key_text, key_records, partition_records, key_records / partition_records AS key_share,
    load_ratio
FROM per_key JOIN loads USING (topic, partition_no) QUALIFY key_rank <= 3
