WITH late AS (SELECT company_id FROM company_records EXCEPT FROM known)
SELECT 'ACQUIRED' AS edge_type, parent_company_id AS src_id, acquired_company_id AS dst_id
FROM acquisition_records WHERE load_no = 1 AND parent_company_id IN (FROM late)
UNION SELECT if(ended, 'EX_EMPLOYEE_OF', 'WORKS_AT'), person_id, company_id FROM stints WHERE company_id IN (FROM late)
