WITH p AS (
  SELECT string_split(translate(pickup_point, '()', ''), ',') AS a,
         string_split(translate(dropoff_point, '()', ''), ',') AS b
  FROM trip_records),
d AS (
  SELECT a, b FROM p
  WHERE regexp_full_match(a[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    AND regexp_full_match(a[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    AND regexp_full_match(b[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    AND regexp_full_match(b[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')),
c AS (
  SELECT floor(TRY_CAST(trim(a[1]) AS DOUBLE) / 0.01) AS fx, floor(TRY_CAST(trim(a[2]) AS DOUBLE) / 0.01) AS fy,
         floor(TRY_CAST(trim(b[1]) AS DOUBLE) / 0.01) AS tx, floor(TRY_CAST(trim(b[2]) AS DOUBLE) / 0.01) AS ty
  FROM d)
SELECT CAST(fx AS INT) AS from_x, CAST(fy AS INT) AS from_y, CAST(tx AS INT) AS to_x, CAST(ty AS INT) AS to_y,
       count(*) AS trips
FROM c
WHERE fx BETWEEN -7450 AND -7370 AND fy BETWEEN 4050 AND 4090
  AND tx BETWEEN -7450 AND -7370 AND ty BETWEEN 4050 AND 4090
GROUP BY ALL
