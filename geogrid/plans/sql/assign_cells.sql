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
  FROM parsed)
SELECT record_id, CAST(floor(lon0 / 1e-2) AS INTEGER) AS x, CAST(floor(lat0 / 1e-2) AS INTEGER) AS y
FROM checked WHERE point_ok
