WITH RECURSIVE walk AS (
    SELECT question_id, company_id, 0 AS hops FROM matches WHERE kind = 'related'
    UNION SELECT question_id, dst, hops + 1 FROM walk JOIN deal_arcs ON src = company_id WHERE hops < 3
),
related AS (
    SELECT question_id, company_id, 'acquisition' AS relation, min(hops) AS hops FROM walk GROUP BY ALL
    UNION
    SELECT question_id, other.company_id, 'person', 1
    FROM matches JOIN links own USING (company_id) JOIN links other USING (person_id) WHERE kind = 'related'
)
SELECT question_id, company_id, relation, hops, company_name
FROM related ANTI JOIN matches USING (question_id, company_id) LEFT JOIN organizations USING (company_id)
