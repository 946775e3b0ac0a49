FROM (
    SELECT 'companies' AS source_table, max(seq) AS winning_seq, company_id AS id, count(*) AS record_count,
           count(DISTINCT (company_name, headcount)) AS version_count
    FROM company_records WHERE load_no = 1 GROUP BY company_id
    UNION ALL
    SELECT 'acquisitions', max(seq), acquired_company_id, count(*), count(DISTINCT (parent_company_id, merged_into_parent_company))
    FROM acquisition_records WHERE load_no = 1 GROUP BY acquired_company_id
    UNION ALL
    SELECT 'employments', max(seq), person_id, count(*), count(DISTINCT (employment_title, end_day))
    FROM employment_records WHERE load_no = 1 GROUP BY person_id, company_id, start_day)
WHERE version_count > 1
