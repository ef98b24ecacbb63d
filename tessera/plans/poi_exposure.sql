-- Per valid POI, valid signal rows within 60 m by brute-force haversine (no tiles).
WITH s AS (
  SELECT "group".latitude AS lat, "group".longitude AS lon FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL
    AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180
    AND NOT isnan("group".latitude) AND NOT isnan("group".longitude)
), p AS (
  SELECT poi_id, latitude, longitude FROM pois
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), m AS (
  SELECT p.poi_id FROM p, s
  WHERE 2 * 6371000 * asin(sqrt(least(1.0,
        pow(sin(radians(s.lat - p.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.longitude) / 2), 2)))) <= 60
)
SELECT p.poi_id, count(m.poi_id) AS signal_count
FROM p LEFT JOIN m USING (poi_id) GROUP BY p.poi_id
