SELECT person_id, company_id, employment_title, start_date, end_date,
       min(loaded_at) OVER same_key AS created,
       CASE WHEN count(*) OVER same_key > 1 THEN loaded_at END AS updated
FROM employment_records
WINDOW same_key AS (PARTITION BY person_id)
QUALIFY row_number() OVER (same_key ORDER BY load_no DESC, seq DESC) = 1
