SELECT record_id, count(*) AS receipts, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM trip_receipts WHERE record_id NOT IN (SELECT record_id FROM trip_records)
GROUP BY record_id
