SELECT *, current_people > headcount AS over_headcount FROM (
    SELECT company_id, company_name, headcount,
           (SELECT count(*) FROM jobs j WHERE j.company_id = o.company_id AND NOT ended) AS current_people,
           (SELECT count(*) FROM jobs j WHERE j.company_id = o.company_id AND ended) AS former_people,
           (SELECT count(*) FROM deals WHERE parent = company_id) AS acquired_count,
           (SELECT count(*) FROM deals WHERE acquired = company_id) AS acquirer_count
    FROM organizations o)
