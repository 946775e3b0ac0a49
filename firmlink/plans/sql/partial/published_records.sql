SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY seq) AS record_no,
       company_id, employment_title, start_date, end_date
FROM employments
