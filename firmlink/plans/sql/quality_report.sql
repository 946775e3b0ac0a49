WITH flags AS (
    SELECT 'companies' AS source_table, MAP {
        'null_key': company_id IS NULL,
        'repeated_key': company_id IS NOT NULL AND seq < max(seq) OVER (PARTITION BY company_id),
        'negative_headcount': headcount < 0} AS broken
    FROM companies
    UNION ALL
    SELECT 'acquisitions', MAP {
        'null_key': parent IS NULL OR acquired IS NULL,
        'repeated_key': parent IS NOT NULL AND acquired IS NOT NULL AND seq < max(seq) OVER (PARTITION BY parent, acquired),
        'self_acquisition': parent = acquired,
        'several_parents': acquired IS NOT NULL AND count(DISTINCT parent) OVER (PARTITION BY acquired) > 1,
        'orphan': parent IS NOT NULL AND parent NOT IN (FROM known) OR acquired IS NOT NULL AND acquired NOT IN (FROM known)}
    FROM (SELECT seq, parent_company_id AS parent, acquired_company_id AS acquired FROM acquisitions)
    UNION ALL
    SELECT 'employments', MAP {
        'null_key': company_id IS NULL OR person_id IS NULL,
        'repeated_key': company_id IS NOT NULL AND person_id IS NOT NULL
            AND seq < max(seq) OVER (PARTITION BY person_id, company_id, start_day),
        'bad_date': start_date IS NOT NULL AND start_day IS NULL OR end_date IS NOT NULL AND end_day IS NULL,
        'end_before_start': end_day < start_day,
        'orphan': company_id IS NOT NULL AND company_id NOT IN (FROM known)}
    FROM dated_employments WHERE load_no = 1
),
rules AS (
    SELECT source_table, unnest(['null_key', 'repeated_key'] || own) AS rule_name FROM (VALUES
        ('companies', ['negative_headcount']),
        ('acquisitions', ['self_acquisition', 'several_parents', 'orphan']),
        ('employments', ['bad_date', 'end_before_start', 'orphan'])) v(source_table, own)
)
SELECT source_table, rule_name, count(*) FILTER (broken[rule_name]) AS bad_rows, count(broken) AS total_rows
FROM rules LEFT JOIN flags USING (source_table) GROUP BY ALL
