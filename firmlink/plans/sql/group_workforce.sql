WITH members AS (
    SELECT company_id, headcount, coalesce(reached, company_id) AS group_id
    FROM organizations LEFT JOIN top_owners USING (company_id)
),
staff AS (
    SELECT group_id, count(DISTINCT person_id) AS people FROM members JOIN jobs USING (company_id) WHERE NOT ended GROUP BY ALL
)
SELECT group_id, count(*) AS member_count, coalesce(sum(headcount) FILTER (headcount >= 0), 0)::BIGINT AS total_headcount,
       coalesce(max(people), 0) AS current_people
FROM members LEFT JOIN staff USING (group_id) GROUP BY ALL
