WITH RECURSIVE arcs AS (
    SELECT 'company' AS src_kind, src, 'company' AS dst_kind, dst FROM deal_arcs
    UNION ALL SELECT 'person', person_id, 'company', company_id FROM links
    UNION ALL SELECT 'company', company_id, 'person', person_id FROM links
),
origin AS (SELECT company_id FROM links GROUP BY company_id ORDER BY count(*) DESC, company_id LIMIT 1),
tree(kind, id, hops, via_kind, via_id) USING KEY (kind, id) AS (
    SELECT 'company', company_id, 0, NULL::VARCHAR, NULL::BIGINT FROM origin
    UNION ALL
    SELECT dst_kind, dst, min(t.hops) + 1, min(src_kind), first(src ORDER BY src_kind, src)
    FROM tree t JOIN arcs ON src_kind = t.kind AND src = t.id
    ANTI JOIN recurring.tree r ON r.kind = dst_kind AND r.id = dst
    GROUP BY dst_kind, dst
)
FROM tree
