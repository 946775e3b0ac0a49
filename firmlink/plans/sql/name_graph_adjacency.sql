WITH arcs AS (
    SELECT a, b, (row_number() OVER (PARTITION BY a ORDER BY b) - 1) // 1000 AS page_no,
           count(*) OVER (PARTITION BY a) AS degree
    FROM (FROM name_pairs UNION SELECT b, a FROM name_pairs)
)
SELECT a AS vertex, page_no::INT AS page_no, degree, list(b ORDER BY b) AS neighbours FROM arcs GROUP BY ALL
UNION ALL SELECT DISTINCT vertex, 0, 0, [] FROM name_vertices WHERE vertex NOT IN (SELECT a FROM arcs)
