WITH RECURSIVE arcs AS (SELECT parent_company_id AS src, acquired_company_id AS dst FROM acquisition_records WHERE load_no = 1),
reaches AS (FROM arcs UNION SELECT r.src, a.dst FROM reaches r JOIN arcs a ON a.src = r.dst)
SELECT src AS company_id, min(dst) AS ring_id, count(*) AS ring_size
FROM (FROM reaches INTERSECT SELECT dst, src FROM reaches) GROUP BY ALL
