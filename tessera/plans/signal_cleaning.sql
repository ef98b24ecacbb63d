-- Distinct mended fixes of both tables, with the number of rows behind each.
WITH rows AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  UNION ALL SELECT utc_timestamp, device_id, geo_location.latitude, geo_location.longitude FROM device_feed
), mended AS (
  SELECT lower(trim(device_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS device_id,
    CASE WHEN utc_timestamp BETWEEN 1000000000 AND 9999999999 THEN utc_timestamp * 1000 ELSE utc_timestamp END AS utc_timestamp, latitude, longitude
  FROM rows
)
SELECT device_id, utc_timestamp, latitude, longitude, count(*) AS copies FROM mended
WHERE device_id IS NOT NULL AND utc_timestamp >= 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND CAST(latitude AS VARCHAR) NOT ILIKE '%nan%' AND CAST(longitude AS VARCHAR) NOT ILIKE '%nan%' AND NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL
