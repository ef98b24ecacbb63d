-- Tile with most nights (0-5 h UTC) per device.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), n AS (SELECT device_id, array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 262144)) + 131072, 262143)::BIGINT >> (17 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 131072)) + 65536, 131071)::BIGINT >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS geo_hash, (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS date FROM vs WHERE device_id <> '00000000-0000-0000-0000-000000000000' AND CAST((((utc_timestamp) % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) BETWEEN 0 AND 5),
c AS (SELECT device_id, geo_hash, count(DISTINCT date) AS nights, count(*) AS night_fixes FROM n GROUP BY ALL)
SELECT device_id, geo_hash, nights, night_fixes FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY nights DESC, night_fixes DESC, geo_hash) AS rn FROM c) WHERE rn = 1
