-- Nearest valid POI within 500 m of each distinct valid signal.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), vp AS (
  SELECT poi_id, name, category, latitude, longitude FROM pois WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (isnan(latitude) OR CAST(latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(longitude) OR CAST(longitude AS VARCHAR) ILIKE '%nan%')
), pairs AS (
  SELECT vp.poi_id, vs.*, (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(vs.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(vs.latitude)) * pow(sin(radians(vs.longitude - vp.longitude) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(vs.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(vs.latitude)) * pow(sin(radians(vs.longitude - vp.longitude) / 2), 2))))) AS distance_m
  FROM vp, vs WHERE (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(vs.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(vs.latitude)) * pow(sin(radians(vs.longitude - vp.longitude) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(vs.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(vs.latitude)) * pow(sin(radians(vs.longitude - vp.longitude) / 2), 2))))) <= 500
)
SELECT device_id, utc_timestamp, latitude, longitude, arg_min(poi_id, (distance_m, poi_id)) AS poi_id, min(distance_m) AS distance_m FROM pairs GROUP BY device_id, utc_timestamp, latitude, longitude
