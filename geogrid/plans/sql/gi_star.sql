WITH raw AS (
  SELECT record_id, pickup_point, pickup_time, uploaded_at,
         string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',') AS f,
         regexp_replace(pickup_time, '^\s+|\s+$', '', 'g') AS t
  FROM trip_records),
parsed AS (
  SELECT record_id, pickup_point, pickup_time, uploaded_at,
         CASE WHEN regexp_full_match(f[1], '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon0,
         CASE WHEN regexp_full_match(f[2], '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat0,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?')
              THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS pickup_ts
  FROM raw),
checked AS (
  SELECT *, coalesce(isfinite(lon0) AND isfinite(lat0), false) AS point_ok, pickup_ts IS NOT NULL AS time_ok
  FROM parsed),
trips AS (SELECT record_id, lon0 AS lon, lat0 AS lat, pickup_ts FROM checked WHERE point_ok AND time_ok),
binned AS (
  SELECT record_id, CAST(floor(lon / 1e-2) AS INTEGER) AS x, CAST(floor(lat / 1e-2) AS INTEGER) AS y,
         CAST(day(pickup_ts) AS INTEGER) AS z
  FROM trips),
clipped AS (
  SELECT * FROM binned
  WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31),
cells AS (SELECT x, y, z, count(*) AS c FROM clipped GROUP BY x, y, z),
m AS (SELECT sum(c) / 102951.0 AS mean, sqrt(greatest(sum(c * c) / 102951.0 - pow(sum(c) / 102951.0, 2), 0)) AS std FROM cells),
sums AS (
  SELECT a.x, a.y, a.z, any_value(a.c) AS count, CAST(sum(b.c) AS BIGINT) AS s
  FROM cells a CROSS JOIN cells b
  WHERE abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
  GROUP BY a.x, a.y, a.z),
scored AS (
  SELECT x, y, z, count, s,
         CASE WHEN m.std > 0 THEN (s - 27 * m.mean) / (m.std * sqrt((27 * 102951.0 - 729) / (102951.0 - 1))) END AS score
  FROM sums CROSS JOIN m)
SELECT x, y, z, count, s, score FROM scored
