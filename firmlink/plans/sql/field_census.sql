WITH fields AS (
    SELECT topic, sent_at, f.key AS field_name, f.type
    FROM objects, json_each(element) f WHERE source = 'log'
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, offset_no, element_no, f.key ORDER BY f.id DESC) = 1
)
SELECT topic, field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS record_count, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM fields GROUP BY ALL
