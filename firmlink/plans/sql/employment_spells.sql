WITH openers AS (
    FROM covers c WHERE NOT EXISTS (
        FROM covers e WHERE e.person_id = c.person_id AND e.company_id = c.company_id
            AND e.first_day < c.first_day AND e.last_day + 1 >= c.first_day)
),
numbered AS (
    SELECT c.*, count(*)::INT AS spell_no
    FROM covers c JOIN openers o USING (person_id, company_id) WHERE o.first_day <= c.first_day GROUP BY ALL
)
SELECT person_id, company_id, spell_no, min(first_day) AS first_day, max(last_day) AS last_day, count(*) AS stint_count
FROM numbered GROUP BY ALL
