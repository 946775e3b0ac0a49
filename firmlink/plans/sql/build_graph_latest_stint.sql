SELECT person_id, company_id, employment_title,
       CASE WHEN company_id IN (FROM known) THEN if(ended, 'EX_EMPLOYEE_OF', 'WORKS_AT') END AS edge_type
FROM persons
