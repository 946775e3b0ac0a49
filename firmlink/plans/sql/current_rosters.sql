SELECT company_id, person_id, company_name, employment_title, start_day
FROM organizations JOIN stints USING (company_id) WHERE NOT ended
QUALIFY row_number() OVER (PARTITION BY company_id, person_id ORDER BY start_day DESC NULLS LAST) = 1
