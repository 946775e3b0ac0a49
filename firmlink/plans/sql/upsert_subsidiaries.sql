SELECT acquired_company_id, parent_company_id, merged_into_parent_company,
       min(loaded_at) OVER same_key AS created,
       CASE WHEN count(*) OVER same_key > 1 THEN loaded_at END AS updated
FROM acquisition_records
WINDOW same_key AS (PARTITION BY acquired_company_id)
QUALIFY row_number() OVER (same_key ORDER BY load_no DESC, seq DESC) = 1
