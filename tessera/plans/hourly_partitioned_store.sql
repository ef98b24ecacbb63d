-- What the store holds in each UTC hour.
SELECT year, month, day, hour, count(*) AS positions, count(DISTINCT device_id) AS devices, count(DISTINCT geo_hash) AS tiles, min(utc_timestamp) AS first_ms, max(utc_timestamp) AS last_ms FROM hourly_positions GROUP BY ALL
