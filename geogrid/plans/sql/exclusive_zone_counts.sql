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
  FROM zc WHERE ok),
raw AS (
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
pts AS (SELECT record_id, lon0 AS lon, lat0 AS lat FROM checked WHERE point_ok),
boxes AS (
  SELECT DISTINCT rectangle, min_x, min_y, max_x, max_y, (max_x - min_x) * (max_y - min_y) AS area FROM zones),
places AS (SELECT lon, lat, count(*) AS trips FROM pts GROUP BY lon, lat),
held AS (
  SELECT p.trips, b.rectangle,
         row_number() OVER (PARTITION BY p.lon, p.lat ORDER BY b.area, b.rectangle) AS place
  FROM places p JOIN boxes b ON p.lon BETWEEN b.min_x AND b.max_x AND p.lat BETWEEN b.min_y AND b.max_y)
SELECT rectangle, CAST(sum(trips) AS BIGINT) AS count FROM held WHERE place = 1 GROUP BY rectangle
