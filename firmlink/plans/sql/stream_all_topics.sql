WITH arrived AS (FROM known UNION SELECT company_id FROM log_records WHERE topic = 'companies'),
history AS (
    FROM (
        SELECT person_id, company_id, start_day, ended, 0 AS seq FROM stints
        UNION ALL
        SELECT person_id, company_id, start_day, coalesce(end_day < DATE '2024-02-01', false), seq
        FROM log_records WHERE topic = 'persons')
    WHERE company_id IN (FROM arrived)
)
SELECT 'ACQUIRED' AS edge_type, parent_company_id AS src_id, acquired_company_id AS dst_id FROM (
    SELECT parent_company_id, acquired_company_id FROM acquisition_records WHERE load_no = 1
    UNION SELECT parent_company_id, acquired_company_id FROM log_records)
WHERE parent_company_id IN (FROM arrived)
UNION SELECT 'EX_EMPLOYEE_OF', person_id, company_id FROM history WHERE ended
UNION SELECT 'WORKS_AT', person_id, company_id FROM history
QUALIFY row_number() OVER (PARTITION BY person_id, company_id, start_day ORDER BY seq DESC) = 1 AND NOT ended
