SELECT parent_company_id, acquired_company_id, min(loaded_at) AS created,
       CASE WHEN count(*) > 1 THEN max(loaded_at) END AS updated
FROM acquisition_records a
WHERE EXISTS (FROM company_records c WHERE c.company_id = a.parent_company_id AND c.load_no <= a.load_no)
GROUP BY ALL
