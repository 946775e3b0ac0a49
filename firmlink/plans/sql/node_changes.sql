WITH records AS (
    SELECT 'Organization' AS label, company_id AS id, load_no, seq,
           MAP {'company_name': company_name, 'headcount': headcount::VARCHAR} AS fields
    FROM company_records
    UNION ALL
    SELECT 'Subsidiary', acquired_company_id, load_no, seq, MAP {
        'merged_into_parent_company': merged_into_parent_company::VARCHAR, 'parent_company_id': parent_company_id::VARCHAR}
    FROM acquisition_records
    UNION ALL
    SELECT 'Person', person_id, load_no, seq, MAP {
        'company_id': company_id::VARCHAR, 'employment_title': employment_title, 'end_date': end_date, 'start_date': start_date}
    FROM employment_records
),
winners AS (FROM records QUALIFY row_number() OVER (PARTITION BY label, id, load_no ORDER BY seq DESC) = 1)
SELECT label, id, if(old.seq IS NULL, 'inserted', 'changed') AS outcome,
       CASE WHEN old.seq IS NOT NULL THEN array_to_string(
           list_filter(map_keys(new.fields), lambda name: new.fields[name] IS DISTINCT FROM old.fields[name]), ',')
       END AS changed_fields
FROM (FROM winners WHERE load_no = 2) new LEFT JOIN (FROM winners WHERE load_no = 1) old USING (label, id)
WHERE new.fields IS DISTINCT FROM old.fields
