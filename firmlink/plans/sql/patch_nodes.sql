WITH patch AS (
    FROM company_records WHERE load_no = 2 QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY seq DESC) = 1
)
SELECT company_id, o.company_name, if(p.seq IS NULL, o.headcount, p.headcount) AS headcount,
       CASE WHEN o.seq IS NULL THEN 'inserted' WHEN p.seq IS NULL THEN 'untouched' ELSE 'patched' END AS outcome
FROM organizations o FULL JOIN patch p USING (company_id)
