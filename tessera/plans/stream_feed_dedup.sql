-- First delivery of every feed event with id and time.
SELECT device_id, utc_timestamp, geo_location.latitude AS latitude, geo_location.longitude AS longitude, min(received_ms) AS received_ms FROM device_feed WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL GROUP BY ALL
