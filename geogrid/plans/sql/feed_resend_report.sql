WITH r AS (SELECT DISTINCT record_id, CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE) AS upload_day FROM trip_records),
q AS (
  SELECT record_id, epoch_us(received_at) AS sent_at, row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS n,
         min(epoch_us(received_at)) OVER (PARTITION BY record_id) AS first_at
  FROM trip_receipts),
c AS (SELECT upload_day, (sent_at - first_at) // 1000000 AS delay FROM q JOIN r USING (record_id) WHERE n > 1)
SELECT upload_day, count(*) AS records,
       (SELECT count(*) FROM c WHERE c.upload_day = r.upload_day) AS copies,
       (SELECT CAST(median(delay) AS DOUBLE) FROM c WHERE c.upload_day = r.upload_day) AS median_delay_s,
       (SELECT max(delay) FROM c WHERE c.upload_day = r.upload_day) AS max_delay_s
FROM r GROUP BY upload_day
