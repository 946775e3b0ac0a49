SELECT DISTINCT person_id, acquired AS former_company_id, parent AS current_company_id
FROM log_records r JOIN jobs j USING (person_id) JOIN deals ON parent = r.company_id AND acquired = j.company_id
WHERE j.ended AND parent <> acquired AND (r.end_day IS NULL OR r.end_day >= DATE '2024-02-01')
