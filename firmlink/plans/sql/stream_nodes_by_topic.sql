SELECT label, CASE topic WHEN 'companies' THEN company_id::VARCHAR WHEN 'persons' THEN person_id::VARCHAR
                         ELSE parent_company_id || ',' || acquired_company_id END AS node_key,
       company_id, company_name, headcount, parent_company_id, acquired_company_id,
       merged_into_parent_company, person_id, employment_title, start_date, end_date
FROM log_records QUALIFY row_number() OVER (PARTITION BY label, node_key ORDER BY seq DESC) = 1
