WITH absorbed AS (SELECT company_id FROM owners WHERE is_merged),
survivors AS (FROM owner_walks WHERE all_merged AND reached NOT IN (FROM absorbed))
SELECT DISTINCT person_id, company_id, reached AS survivor_id, hops
FROM stints JOIN absorbed USING (company_id) LEFT JOIN survivors USING (company_id) WHERE NOT ended
