SELECT company_id, vertex, count(*) OVER same AS company_count, min(company_id) OVER same AS first_company_id
FROM (SELECT company_id, replace(company_name, ' ', '_') AS vertex FROM organizations WHERE company_name IS NOT NULL)
WINDOW same AS (PARTITION BY vertex)
QUALIFY company_count > 1
