WITH h AS (SELECT c5 AS hx, c6 AS hy FROM export_rows ORDER BY line_no LIMIT 1),
body AS (
  SELECT e.line_no, e.c5, e.c6 FROM export_rows e CROSS JOIN h
  WHERE NOT (e.c5 IS NOT DISTINCT FROM h.hx AND e.c6 IS NOT DISTINCT FROM h.hy)),
m AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(c5, '\s*[+-]?(?:[0-9]{1,10}(?:\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(TRY_CAST(regexp_replace(c5, '^\s+|\s+$', '', 'g') AS DECIMAL(24,14)) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(c6, '\s*[+-]?(?:[0-9]{1,10}(?:\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(TRY_CAST(regexp_replace(c6, '^\s+|\s+$', '', 'g') AS DECIMAL(24,14)) AS DOUBLE) END AS lat
  FROM body),
proj AS (
  SELECT line_no, 6378137.0 * radians(lon) AS x, 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
  FROM m WHERE lon IS NOT NULL AND lat IS NOT NULL AND abs(lat) <= 85.06),
ext AS (SELECT max(x) - min(x) AS width, max(y) - min(y) AS height FROM proj HAVING count(*) > 0)
SELECT CAST(i AS INTEGER) AS step, i * (0.01 * greatest(width, height)) / 10 AS distance
FROM ext CROSS JOIN range(1, 11) AS r(i)
