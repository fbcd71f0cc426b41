WITH zf AS (
  SELECT line_no, rectangle, string_split(rectangle, ',') AS f FROM zone_rects),
zp AS (
  SELECT line_no, rectangle, len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x1,
         CASE WHEN regexp_full_match(f[2], '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS y1,
         CASE WHEN regexp_full_match(f[3], '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x2,
         CASE WHEN regexp_full_match(f[4], '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS y2
  FROM zf),
zc AS (
  SELECT *, coalesce(isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2), false) AS ok FROM zp),
zones AS (
  SELECT line_no, rectangle, x1, y1, x2, y2, least(x1, x2) AS min_x, least(y1, y2) AS min_y,
         greatest(x1, x2) AS max_x, greatest(y1, y2) AS max_y
  FROM zc WHERE ok)
SELECT * FROM zones
