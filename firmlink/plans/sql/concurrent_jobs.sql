WITH shared AS (
    SELECT person_id, a.company_id AS company_a, b.company_id AS company_b,
           unnest(generate_series(greatest(a.first_day, b.first_day), least(a.last_day, b.last_day), INTERVAL 1 DAY))::DATE AS day
    FROM covers a JOIN covers b USING (person_id) WHERE a.company_id < b.company_id
)
SELECT person_id, company_a, company_b, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS shared_days
FROM shared GROUP BY ALL HAVING shared_days > 1
