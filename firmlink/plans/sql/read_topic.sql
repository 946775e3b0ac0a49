SELECT partition_no, offset_no, element_no, sent_at, company_id, person_id, employment_title, start_date, end_date
FROM objects WHERE source = 'log' AND topic = 'persons' AND offset_no >= 10
