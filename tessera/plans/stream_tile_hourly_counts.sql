-- Distinct valid feed events whose first delivery is at most a day late, per precision-6 tile and UTC hour.
WITH ev AS (
  SELECT device_id, utc_timestamp, geo_location.latitude AS latitude, geo_location.longitude AS longitude, min(received_ms) AS first_ms FROM device_feed
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND geo_location.latitude BETWEEN -90 AND 90 AND geo_location.longitude BETWEEN -180 AND 180 AND NOT (isnan(geo_location.latitude) OR CAST(geo_location.latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(geo_location.longitude) OR CAST(geo_location.longitude AS VARCHAR) ILIKE '%nan%') GROUP BY ALL
), ok AS (SELECT * FROM ev WHERE first_ms - utc_timestamp <= 86400000)
SELECT array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 32768)) + 16384, 32767)::BIGINT >> (14 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 32768)) + 16384, 32767)::BIGINT >> (14 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS geo_hash, make_timestamp((floor(utc_timestamp / 3600000.0) * 3600000)::BIGINT * 1000) AS window_start, count(*) AS signal_count, count(DISTINCT device_id) AS device_count FROM ok GROUP BY ALL
