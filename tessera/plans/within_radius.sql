-- Valid signals within 2 km of (-16.95, 179.996).
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
)
SELECT utc_timestamp, device_id, latitude, longitude, (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(latitude - -16.95) / 2), 2) + cos(radians(-16.95)) * cos(radians(latitude)) * pow(sin(radians(longitude - 179.996) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(latitude - -16.95) / 2), 2) + cos(radians(-16.95)) * cos(radians(latitude)) * pow(sin(radians(longitude - 179.996) / 2), 2))))) AS distance_m FROM vs WHERE (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(latitude - -16.95) / 2), 2) + cos(radians(-16.95)) * cos(radians(latitude)) * pow(sin(radians(longitude - 179.996) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(latitude - -16.95) / 2), 2) + cos(radians(-16.95)) * cos(radians(latitude)) * pow(sin(radians(longitude - 179.996) / 2), 2))))) <= 2000
