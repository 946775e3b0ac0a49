WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY parent_company_id ORDER BY seq) - 1) // 1000 AS page,
           count(*) OVER (PARTITION BY parent_company_id) AS total
    FROM acquisitions WHERE acquired_company_id IS NOT NULL
),
pages AS (
    SELECT parent_company_id AS company_id, page, total, list(acquired_company_id ORDER BY seq) AS ids
    FROM numbered GROUP BY ALL
)
SELECT company_id, coalesce(page, 0)::INT AS page_no, coalesce(total, 0) AS acquisition_count,
       coalesce(ids, []) AS acquired_ids
FROM known LEFT JOIN pages USING (company_id)
