WITH steps AS (
    SELECT person_id, lag(company_id) OVER career AS from_company_id, company_id AS to_company_id,
           start_day AS move_day, (start_day - lag(end_day) OVER career)::INT AS gap_days
    FROM stints WHERE start_day IS NOT NULL
    WINDOW career AS (PARTITION BY person_id ORDER BY start_day, company_id)
)
SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY move_day, to_company_id)::INT AS move_no,
       * EXCLUDE (person_id)
FROM steps WHERE from_company_id <> to_company_id
