SELECT former_company_id, current_company_id, count(*) AS people,
       row_number() OVER (PARTITION BY current_company_id ORDER BY count(*) DESC, former_company_id) AS source_rank
FROM moved_people GROUP BY former_company_id, current_company_id
