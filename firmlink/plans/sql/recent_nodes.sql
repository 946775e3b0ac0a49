SELECT label, coalesce(person_id, acquired_company_id, company_id) AS id, max(sent_at) AS changed_at,
       (epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(max(sent_at))) // 60000000 AS minutes_ago
FROM log_records GROUP BY ALL HAVING minutes_ago <= 15
