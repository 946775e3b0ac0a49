SELECT question_id, label, id, caption
FROM questions JOIN (
    SELECT company_id, 'Organization' AS label, company_id AS id, company_name AS caption FROM organizations
    UNION ALL SELECT company_id, 'Person', person_id, employment_title FROM persons) USING (company_id)
WHERE kind = 'find'
