WITH winners AS (
    FROM log_records WHERE topic = 'persons'
    QUALIFY row_number() OVER (PARTITION BY person_id, company_id, start_day ORDER BY seq DESC) = 1
)
SELECT company_id, count(DISTINCT person_id) FILTER (end_day IS NULL OR end_day >= DATE '2024-02-01') AS current_people,
       count(DISTINCT person_id) - current_people AS former_people
FROM winners GROUP BY company_id
