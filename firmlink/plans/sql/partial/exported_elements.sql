SELECT 'node' AS kind, 'Organization' AS label, company_id AS id, NULL::BIGINT AS target_id, company_name AS caption
FROM organizations
UNION ALL SELECT 'node', 'Subsidiary', acquired_company_id, NULL, NULL FROM subsidiaries
UNION ALL SELECT 'node', 'Person', person_id, NULL, employment_title FROM persons
UNION ALL SELECT 'relationship', *, NULL FROM edges
