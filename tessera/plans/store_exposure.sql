-- Store rows and devices within 60 m per valid POI.
WITH vp AS (
  SELECT poi_id, name, category, latitude, longitude FROM pois WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (isnan(latitude) OR CAST(latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(longitude) OR CAST(longitude AS VARCHAR) ILIKE '%nan%')
), m AS (SELECT vp.poi_id, h.device_id FROM vp, hourly_positions h WHERE (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(h.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(h.latitude)) * pow(sin(radians(h.longitude - vp.longitude) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(h.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(h.latitude)) * pow(sin(radians(h.longitude - vp.longitude) / 2), 2))))) <= 60)
SELECT vp.poi_id, count(m.poi_id) AS position_count, count(DISTINCT m.device_id) AS device_count FROM vp LEFT JOIN m USING (poi_id) GROUP BY vp.poi_id
