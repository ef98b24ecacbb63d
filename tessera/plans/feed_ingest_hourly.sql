-- Latest valid feed fix per tile, UTC hour and device, with prefix and hour label.
WITH vf AS (
  SELECT utc_timestamp, device_id, geo_location.latitude AS latitude, geo_location.longitude AS longitude FROM device_feed
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND geo_location.latitude BETWEEN -90 AND 90 AND geo_location.longitude BETWEEN -180 AND 180 AND NOT (isnan(geo_location.latitude) OR CAST(geo_location.latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(geo_location.longitude) OR CAST(geo_location.longitude AS VARCHAR) ILIKE '%nan%')
), k AS (SELECT *, array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 262144)) + 131072, 262143)::BIGINT >> (17 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 131072)) + 65536, 131071)::BIGINT >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS geo_hash, (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS d, CAST((((utc_timestamp) % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour FROM vf)
SELECT geo_hash, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, hour, device_id, utc_timestamp, latitude, longitude, substr(geo_hash, 1, 3) AS tile_prefix,
printf('%d/%d.%d.%d', year(d), month(d), day(d), hour) AS hour_label FROM (
  SELECT *, row_number() OVER (PARTITION BY geo_hash, d, hour, device_id ORDER BY utc_timestamp DESC, latitude DESC, longitude DESC) AS rn FROM k) WHERE rn = 1
