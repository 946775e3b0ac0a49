WITH RECURSIVE arcs AS (
    FROM deal_arcs UNION SELECT a.company_id, b.company_id FROM links a JOIN links b USING (person_id)
),
components(company_id, component_id) USING KEY (company_id) AS (
    SELECT company_id, company_id FROM (FROM known UNION SELECT acquired FROM deals)
    UNION ALL
    SELECT dst, min(c.component_id)
    FROM components c JOIN arcs ON src = c.company_id JOIN recurring.components r ON r.company_id = dst
    WHERE c.component_id < r.component_id GROUP BY dst
)
SELECT component_id, count(DISTINCT company_id) AS company_count, count(DISTINCT person_id) AS person_count
FROM components LEFT JOIN links USING (company_id) GROUP BY ALL
