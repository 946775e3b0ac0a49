FROM (
    SELECT 'acquisitions' AS source_table, seq, 'unknown_parent' AS reason, parent_company_id AS missing_company_id
    FROM acquisitions
    UNION ALL SELECT 'acquisitions', seq, 'unknown_acquired', acquired_company_id FROM acquisitions
    UNION ALL SELECT 'employments', seq, 'unknown_employer', company_id FROM employments)
WHERE missing_company_id IS NOT NULL AND missing_company_id NOT IN (FROM known)
