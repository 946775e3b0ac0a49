SELECT question_id, person_id, former_company_id, current_company_id
FROM questions q JOIN matches m USING (question_id)
JOIN moved_people ON current_company_id = m.company_id
JOIN organizations o ON o.company_id = former_company_id
WHERE q.kind = 'ex_employees' AND CASE
    WHEN former_name IS NULL THEN true
    WHEN former_name = '' THEN false
    WHEN is_partial THEN contains(lower(o.company_name), lower(former_name))
    ELSE lower(o.company_name) = lower(former_name) END
