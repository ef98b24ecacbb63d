-- One row per feed event with first and last arrival and deliveries.
SELECT device_id, utc_timestamp, geo_location.latitude AS latitude, geo_location.longitude AS longitude, min(received_ms) AS first_received_ms, max(received_ms) AS last_received_ms, count(*) AS deliveries
FROM device_feed WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL GROUP BY ALL
