WITH RECURSIVE arcs AS (
    SELECT former_company_id AS src, current_company_id AS dst, count(*) / sum(count(*)) OVER (PARTITION BY former_company_id) AS share
    FROM moved_people GROUP BY former_company_id, current_company_id
),
size AS (SELECT count(*) AS n FROM known),
scores AS (
    SELECT company_id, 1 / n AS score, 0 AS step FROM known, size
    UNION ALL
    SELECT company_id, (0.15 + 0.85 * coalesce(sum(score) FILTER (is_sink) OVER (), 0)) / n + 0.85 * coalesce(received, 0), step + 1
    FROM (SELECT *, company_id NOT IN (SELECT src FROM arcs) AS is_sink FROM scores, size)
    LEFT JOIN (SELECT dst, sum(score * share) AS received FROM scores JOIN arcs ON src = company_id GROUP BY dst) ON dst = company_id
    WHERE step < 20
)
SELECT company_id, score FROM scores WHERE step = 20
