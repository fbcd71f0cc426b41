WITH raw AS (
  SELECT DISTINCT record_id, string_split(translate(pickup_point, '()', ''), ',') AS a,
         string_split(translate(dropoff_point, '()', ''), ',') AS b, regexp_replace(pickup_time, '^\s+|\s+$', '', 'g') AS t
  FROM trip_records),
d AS (
  SELECT record_id, TRY_CAST(trim(a[1]) AS DOUBLE) AS fx, TRY_CAST(trim(a[2]) AS DOUBLE) AS fy,
         TRY_CAST(trim(b[1]) AS DOUBLE) AS tx, TRY_CAST(trim(b[2]) AS DOUBLE) AS ty,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?')
              THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM raw
  WHERE regexp_full_match(a[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    AND regexp_full_match(a[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    AND regexp_full_match(b[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    AND regexp_full_match(b[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')),
trips AS (
  SELECT record_id, ts, epoch_us(ts) // 600000000 AS slot,
         6378137.0 * radians(fx) AS fx, 6378137.0 * ln(tan(pi() / 4 + radians(fy) / 2)) AS fy,
         6378137.0 * radians(tx) AS tx, 6378137.0 * ln(tan(pi() / 4 + radians(ty) / 2)) AS ty
  FROM d
  WHERE ts IS NOT NULL AND floor(fx / 0.01) BETWEEN -7450 AND -7370 AND floor(fy / 0.01) BETWEEN 4050 AND 4090
    AND floor(tx / 0.01) BETWEEN -7450 AND -7370 AND floor(ty / 0.01) BETWEEN 4050 AND 4090),
near AS (SELECT *, unnest([slot - 1, slot, slot + 1]) AS other FROM trips),
shared AS (
  SELECT DISTINCT a.record_id
  FROM near a JOIN trips b ON a.other = b.slot AND a.record_id <> b.record_id
  WHERE abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 600000000
    AND sqrt((a.fx - b.fx) ** 2 + (a.fy - b.fy) ** 2) <= 1000 AND sqrt((a.tx - b.tx) ** 2 + (a.ty - b.ty) ** 2) <= 1000)
SELECT CAST(hour(ts) AS INT) AS hour, count(*) AS trips, count(s.record_id) AS shareable
FROM trips t LEFT JOIN shared s USING (record_id)
GROUP BY ALL
