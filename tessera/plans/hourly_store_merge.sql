-- Store after upserting the valid raw load: latest fix per key, ties to the store row.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), k AS (SELECT *, array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 262144)) + 131072, 262143)::BIGINT >> (17 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 131072)) + 65536, 131071)::BIGINT >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS geo_hash, (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS d, CAST((((utc_timestamp) % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour FROM vs),
n AS (SELECT geo_hash, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, hour, device_id, utc_timestamp, latitude, longitude, 0 AS s FROM k),
u AS (SELECT geo_hash, year, month, day, hour, device_id, utc_timestamp, latitude, longitude, 1 AS s FROM hourly_positions UNION ALL SELECT * FROM n)
SELECT geo_hash, year, month, day, hour, device_id, utc_timestamp, latitude, longitude, substr(geo_hash, 1, 3) AS tile_prefix FROM (
  SELECT *, row_number() OVER (PARTITION BY geo_hash, year, month, day, hour, device_id ORDER BY utc_timestamp DESC, latitude DESC, longitude DESC, s DESC) AS rn FROM u) WHERE rn = 1
