SELECT company_id, company_name, headcount,
       min(loaded_at) OVER same_key AS created,
       CASE WHEN count(*) OVER same_key > 1 THEN loaded_at END AS updated
FROM company_records
WINDOW same_key AS (PARTITION BY company_id)
QUALIFY row_number() OVER (same_key ORDER BY load_no DESC, seq DESC) = 1
