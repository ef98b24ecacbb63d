-- Feed rows that are invalid or arrived over a day late, with the first reason.
SELECT * FROM (SELECT utc_timestamp, device_id, geo_location.latitude AS latitude, geo_location.longitude AS longitude, received_ms, received_ms - utc_timestamp AS lag_ms,
CASE WHEN geo_location IS NULL THEN 'null_location' WHEN device_id IS NULL THEN 'null_device' WHEN utc_timestamp IS NULL THEN 'null_time'
WHEN geo_location.latitude IS NULL OR geo_location.longitude IS NULL THEN 'null_coordinate' WHEN (isnan(geo_location.latitude) OR CAST(geo_location.latitude AS VARCHAR) ILIKE '%nan%') OR (isnan(geo_location.longitude) OR CAST(geo_location.longitude AS VARCHAR) ILIKE '%nan%') THEN 'nan_coordinate'
WHEN geo_location.latitude NOT BETWEEN -90 AND 90 THEN 'latitude_out_of_range' WHEN geo_location.longitude NOT BETWEEN -180 AND 180 THEN 'longitude_out_of_range'
WHEN received_ms - utc_timestamp > 86400000 THEN 'too_late' END AS reason FROM device_feed) WHERE reason IS NOT NULL
