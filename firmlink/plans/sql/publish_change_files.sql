SELECT b.offset_no AS file_id, topic, row_number() OVER (PARTITION BY topic ORDER BY b.offset_no) - 1 AS offset_no,
       len(elements) AS element_count, text AS payload
FROM batches b
WHERE source = 'files' AND topic IN ('companies', 'acq_companies', 'persons') AND elements IS NOT NULL
