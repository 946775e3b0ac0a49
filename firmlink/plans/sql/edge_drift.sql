WITH rebuilt AS (
    SELECT 'ACQUIRED' AS edge_type, parent_company_id AS src_id, acquired_company_id AS dst_id
    FROM acquisition_records WHERE parent_company_id IN (SELECT company_id FROM company_records)
    UNION
    SELECT if(ended, 'EX_EMPLOYEE_OF', 'WORKS_AT'), person_id, company_id
    FROM employment_records WHERE company_id IN (SELECT company_id FROM company_records)
    QUALIFY row_number() OVER (PARTITION BY person_id, company_id, start_day ORDER BY load_no DESC, seq DESC) = 1
),
kept AS (SELECT edge_type, src_id, dst_id FROM updated_edges)
SELECT *, 'missing' AS drift FROM (FROM rebuilt EXCEPT FROM kept)
UNION ALL SELECT *, 'unsupported' FROM (FROM kept EXCEPT FROM rebuilt)
