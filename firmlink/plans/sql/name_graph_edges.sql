SELECT DISTINCT least(p.a, p.b) AS a, greatest(p.a, p.b) AS b FROM name_pairs p
