SELECT label, partition_no, offset_no, element_no,
       company_id, company_name, headcount, parent_company_id, acquired_company_id,
       merged_into_parent_company, person_id, employment_title, start_date, end_date
FROM log_records
