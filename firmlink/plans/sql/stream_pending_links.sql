WITH needed AS (
    SELECT topic, coalesce(parent_company_id, company_id) AS company_id,
           coalesce(acquired_company_id, person_id) AS other_id, count(*) AS record_count
    FROM log_records WHERE topic <> 'companies' GROUP BY ALL
)
SELECT *, if(company_id IN (SELECT company_id FROM log_records WHERE topic = 'companies'), 'linked', 'pending') AS link_state
FROM needed WHERE company_id NOT IN (FROM known)
