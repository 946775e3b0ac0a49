WITH RECURSIVE families(company_id, family_id) USING KEY (company_id) AS (
    SELECT company_id, company_id FROM (FROM known UNION SELECT acquired FROM deals)
    UNION ALL
    SELECT dst, min(f.family_id)
    FROM families f JOIN deal_arcs ON src = f.company_id JOIN recurring.families r ON r.company_id = dst
    WHERE f.family_id < r.family_id GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM families
