SELECT topic, partition_no, offset_no, element_no, reason FROM (
    SELECT source, topic, partition_no, offset_no, -1 AS element_no,
           CASE WHEN topic NOT IN ('companies', 'acq_companies', 'persons') THEN 'unknown_topic'
                WHEN document IS NULL THEN 'invalid_json'
                WHEN elements IS NULL THEN 'not_array' END AS reason
    FROM batches
    UNION ALL
    SELECT source, topic, partition_no, offset_no, element_no, 'not_object' FROM elements
    WHERE topic IN ('companies', 'acq_companies', 'persons') AND json_type(element) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT source, topic, partition_no, offset_no, element_no, reason FROM judged_objects)
WHERE source = 'log' AND reason IS NOT NULL
