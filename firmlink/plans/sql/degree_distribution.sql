SELECT edge_type, direction, degree, count(*) AS node_count, min(id) AS example_id FROM (
    SELECT edge_type, 'out' AS direction, src_id AS id, count(*) AS degree FROM edges GROUP BY ALL
    UNION ALL SELECT edge_type, 'in', dst_id, count(*) FROM edges GROUP BY ALL)
GROUP BY ALL
