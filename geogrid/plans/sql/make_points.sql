WITH m AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(c5, '\s*[+-]?(?:[0-9]{1,10}(?:\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(TRY_CAST(regexp_replace(c5, '^\s+|\s+$', '', 'g') AS DECIMAL(24,14)) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(c6, '\s*[+-]?(?:[0-9]{1,10}(?:\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(TRY_CAST(regexp_replace(c6, '^\s+|\s+$', '', 'g') AS DECIMAL(24,14)) AS DOUBLE) END AS lat
  FROM export_rows)
SELECT line_no, lon, lat FROM m WHERE lon IS NOT NULL AND lat IS NOT NULL
