WITH states AS (
    SELECT company_id, company_name, headcount, 0 AS seq, NULL AS sent_at FROM organizations
    UNION ALL SELECT company_id, company_name, headcount, seq, sent_at FROM log_records WHERE topic = 'companies'
),
openers AS (
    SELECT *, max(sent_at) OVER history AS valid_from FROM states
    WINDOW history AS (PARTITION BY company_id ORDER BY seq)
    QUALIFY lag((company_name, headcount)) OVER history IS DISTINCT FROM (company_name, headcount)
)
SELECT company_id, (row_number() OVER versions)::INT AS version_no, company_name, headcount,
       valid_from, lead(valid_from) OVER versions AS valid_to
FROM openers WINDOW versions AS (PARTITION BY company_id ORDER BY seq)
