-- Valid POI pairs within 100 m with distance and midpoint.
WITH vp AS (
  SELECT poi_id, name, category, latitude, longitude FROM pois WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (isnan(latitude) OR CAST(latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(longitude) OR CAST(longitude AS VARCHAR) ILIKE '%nan%')
), p AS (SELECT a.poi_id AS poi_a, b.poi_id AS poi_b, radians(a.latitude) AS p1, radians(b.latitude) AS p2, radians(a.longitude) AS l1, radians(b.longitude - a.longitude) AS dl, (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS distance_m FROM vp a JOIN vp b ON a.poi_id < b.poi_id WHERE (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) <= 100)
SELECT poi_a, poi_b, distance_m, degrees(atan2(sin(p1) + sin(p2), sqrt(pow(cos(p1) + cos(p2) * cos(dl), 2) + pow(cos(p2) * sin(dl), 2)))) AS mid_latitude,
((degrees(l1 + atan2(cos(p2) * sin(dl), cos(p1) + cos(p2) * cos(dl))) + 180) % 360 + 360) % 360 - 180 AS mid_longitude FROM p
