-- Store rows whose tile holds a valid POI.
WITH vp AS (
  SELECT poi_id, name, category, latitude, longitude FROM pois WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (isnan(latitude) OR CAST(latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(longitude) OR CAST(longitude AS VARCHAR) ILIKE '%nan%')
), t AS (SELECT DISTINCT array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 262144)) + 131072, 262143)::BIGINT >> (17 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 131072)) + 65536, 131071)::BIGINT >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS geo_hash FROM vp)
SELECT geo_hash, year, month, day, hour, device_id, utc_timestamp, latitude, longitude FROM hourly_positions WHERE geo_hash IN (SELECT geo_hash FROM t)
