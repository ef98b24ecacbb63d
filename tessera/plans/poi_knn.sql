-- Five nearest other valid POIs of each valid POI.
WITH vp AS (
  SELECT poi_id, name, category, latitude, longitude FROM pois WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (isnan(latitude) OR CAST(latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(longitude) OR CAST(longitude AS VARCHAR) ILIKE '%nan%')
), d AS (SELECT a.poi_id, b.poi_id AS neighbour_id, (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS distance_m FROM vp a JOIN vp b ON a.poi_id <> b.poi_id)
SELECT * FROM (SELECT poi_id, row_number() OVER (PARTITION BY poi_id ORDER BY distance_m, neighbour_id)::INT AS neighbour_rank, neighbour_id, distance_m FROM d) WHERE neighbour_rank <= 5
