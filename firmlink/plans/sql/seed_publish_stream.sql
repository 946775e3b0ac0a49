SELECT f.company_id, f.company_name, f.headcount, o.headcount AS old_headcount,
       CASE WHEN o.company_id IS NULL THEN 'inserted'
            WHEN f.company_name IS DISTINCT FROM o.company_name OR f.headcount IS DISTINCT FROM o.headcount THEN 'changed'
            ELSE 'unchanged' END AS outcome
FROM last_filed_companies f LEFT JOIN organizations o ON o.company_id = f.company_id
