-- Distinct valid feed events and devices within 60 m per POI and UTC day.
WITH ev AS (
  SELECT device_id, utc_timestamp, geo_location.latitude AS latitude, geo_location.longitude AS longitude, min(received_ms) AS first_ms FROM device_feed
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND geo_location.latitude BETWEEN -90 AND 90 AND geo_location.longitude BETWEEN -180 AND 180 AND NOT (isnan(geo_location.latitude) OR CAST(geo_location.latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(geo_location.longitude) OR CAST(geo_location.longitude AS VARCHAR) ILIKE '%nan%') GROUP BY ALL
), vp AS (
  SELECT poi_id, name, category, latitude, longitude FROM pois WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (isnan(latitude) OR CAST(latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(longitude) OR CAST(longitude AS VARCHAR) ILIKE '%nan%')
), m AS (SELECT vp.poi_id, ev.* FROM vp, ev WHERE (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(ev.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(ev.latitude)) * pow(sin(radians(ev.longitude - vp.longitude) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(ev.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(ev.latitude)) * pow(sin(radians(ev.longitude - vp.longitude) / 2), 2))))) <= 60)
SELECT poi_id, (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS date, count(*) AS signal_count, count(DISTINCT device_id) AS device_count FROM m GROUP BY ALL
