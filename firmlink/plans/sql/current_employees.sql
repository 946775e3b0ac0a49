SELECT question_id, company_id, person_id, employment_title, start_day
FROM matches JOIN stints USING (company_id) WHERE kind = 'employees' AND NOT ended
QUALIFY row_number() OVER (PARTITION BY question_id, company_id, person_id ORDER BY start_day DESC NULLS LAST) = 1
