SELECT topic, partition_no, record_offset,
    [{header_key: h.header_key, header_value: decode(h.header_value)}
     FOR h IN inputs.headers IF h.header_key IS DISTINCT FROM '__TypeId__'] AS headers,
    coalesce(len([h FOR h IN inputs.headers IF h.header_key = '__TypeId__']), 0)::INT AS removed
FROM inputs
