WITH ends AS (
  SELECT pickup_point AS point, pickup_time AS time, 1 AS pickup FROM trip_records
  UNION ALL SELECT dropoff_point, dropoff_time, 0 FROM trip_records),
raw AS (
  SELECT string_split(translate(point, '()', ''), ',') AS f, regexp_replace(time, '^\s+|\s+$', '', 'g') AS t, pickup FROM ends),
parsed AS (
  SELECT CASE WHEN regexp_full_match(f[1], '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[1]) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(f[2], '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?')
              THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS ts, pickup
  FROM raw),
cells AS (SELECT floor(lon / 0.01) AS x, floor(lat / 0.01) AS y, hour(ts) AS hour, pickup FROM parsed WHERE ts IS NOT NULL)
SELECT CAST(x AS INT) AS x, CAST(y AS INT) AS y, CAST(hour AS INT) AS hour, CAST(sum(pickup) AS BIGINT) AS pickups,
       CAST(sum(1 - pickup) AS BIGINT) AS dropoffs, CAST(sum(1 - 2 * pickup) AS BIGINT) AS imbalance
FROM cells WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090
GROUP BY ALL
