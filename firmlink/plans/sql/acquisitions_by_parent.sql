SELECT company_id, count(acquired_company_id) AS acquisition_count,
       coalesce(list(acquired_company_id ORDER BY seq) FILTER (acquired_company_id IS NOT NULL), []) AS acquired_ids
FROM known LEFT JOIN acquisitions ON parent_company_id = company_id GROUP BY ALL
