WITH times AS (SELECT person_id, company_id, min(first_day) AS first_day, max(last_day) AS last_day FROM covers GROUP BY ALL)
SELECT a.*, count(*) - 1 AS colleagues
FROM times a JOIN times b ON a.company_id = b.company_id AND a.first_day <= b.last_day AND b.first_day <= a.last_day
GROUP BY ALL
