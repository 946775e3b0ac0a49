SELECT company_id, company_name, replace(company_name, ' ', '_') AS display_name
FROM organizations ANTI JOIN employments USING (company_id) ANTI JOIN acquisitions ON parent_company_id = company_id
