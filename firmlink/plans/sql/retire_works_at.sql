SELECT person_id, company_id,
       bool_or(NOT ended) AND bool_and(ended_later) AS works_at_removed,
       NOT bool_or(ended) AND bool_or(ended_later) AS ex_employee_added
FROM (SELECT *, coalesce(end_day < DATE '2024-08-01', false) AS ended_later FROM stints)
WHERE company_id IN (FROM known)
GROUP BY ALL HAVING works_at_removed OR ex_employee_added
