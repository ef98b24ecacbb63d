-- Store rows in the box south -17.2, north -16.7, west 179.8, east -179.8 and [2026-03-10, 2026-03-17).
SELECT geo_hash, year, month, day, hour, device_id, utc_timestamp, latitude, longitude FROM hourly_positions
WHERE utc_timestamp >= 1773100800000 AND utc_timestamp < 1773705600000 AND latitude BETWEEN -17.2 AND -16.7 AND (longitude >= 179.8 OR longitude <= -179.8)
