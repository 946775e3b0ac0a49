WITH keyed AS (
    SELECT offset_no, count(*) AS n FROM judged_objects
    WHERE source = 'files' AND reason IS DISTINCT FROM 'null_key' GROUP BY ALL
)
SELECT offset_no AS file_id,
       CASE WHEN topic NOT IN ('companies', 'acq_companies', 'persons') THEN 'unknown_entity'
            WHEN text IS NULL THEN 'missing'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN elements IS NULL THEN 'not_array'
            WHEN len(elements) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN status IN ('ok', 'empty') THEN len(elements) END AS element_count,
       element_count - coalesce(n, 0) AS keyless_count
FROM batches LEFT JOIN keyed USING (offset_no) WHERE source = 'files'
