SELECT 'Organization' AS label, company_id AS id, company_id, company_name, headcount FROM organizations
UNION ALL BY NAME
SELECT 'Subsidiary' AS label, acquired_company_id AS id, parent_company_id, acquired_company_id, merged_into_parent_company
FROM subsidiaries
UNION ALL BY NAME
SELECT 'Person' AS label, person_id AS id, company_id, person_id, employment_title, start_date, end_date FROM persons
