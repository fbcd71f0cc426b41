WITH h AS (SELECT c5 AS hx, c6 AS hy FROM export_rows ORDER BY line_no LIMIT 1)
SELECT e.line_no, e.c5 AS x, e.c6 AS y
FROM export_rows e CROSS JOIN h
WHERE NOT (e.c5 IS NOT DISTINCT FROM h.hx AND e.c6 IS NOT DISTINCT FROM h.hy)
