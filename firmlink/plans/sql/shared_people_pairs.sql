WITH sized AS (SELECT *, count(*) OVER (PARTITION BY company_id) AS people FROM links)
SELECT a.company_id AS company_a, b.company_id AS company_b, count(*) AS shared_people,
       count(*) / (max(a.people) + max(b.people) - count(*)) AS overlap
FROM sized a JOIN sized b USING (person_id) WHERE a.company_id < b.company_id GROUP BY ALL
