WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY company_id ORDER BY seq) - 1) // 1000 AS page,
           count(*) OVER (PARTITION BY company_id) AS total
    FROM employments WHERE person_id IS NOT NULL
),
pages AS (
    SELECT company_id, page, total, list(replace(concat(person_id, ':', employment_title), ' ', '_') ORDER BY seq) AS labels
    FROM numbered GROUP BY ALL
)
SELECT company_id, coalesce(page, 0)::INT AS page_no, coalesce(total, 0) AS record_count, coalesce(labels, []) AS employees
FROM known LEFT JOIN pages USING (company_id)
