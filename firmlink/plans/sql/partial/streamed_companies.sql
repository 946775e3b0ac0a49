SELECT company_id, company_name, headcount, seq > 0 AS streamed FROM (
    SELECT company_id, company_name, headcount, 0 AS seq FROM organizations
    UNION ALL SELECT company_id, company_name, headcount, seq FROM log_records WHERE topic = 'companies')
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY seq DESC) = 1
