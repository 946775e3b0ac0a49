SELECT topic, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS messages,
       count(*) - count(elements) AS malformed, coalesce(sum(len(elements)), 0)::BIGINT AS elements,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM batches WHERE source = 'log' GROUP BY ALL
