-- Every valid row of both sources, with its precision-6 tile and UTC day.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), vf AS (
  SELECT utc_timestamp, device_id, geo_location.latitude AS latitude, geo_location.longitude AS longitude FROM device_feed
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND geo_location.latitude BETWEEN -90 AND 90 AND geo_location.longitude BETWEEN -180 AND 180 AND NOT (isnan(geo_location.latitude) OR CAST(geo_location.latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(geo_location.longitude) OR CAST(geo_location.longitude AS VARCHAR) ILIKE '%nan%')
), both_sources AS (SELECT * FROM vs UNION ALL SELECT * FROM vf),
tiled AS (SELECT *, array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 32768)) + 16384, 32767)::BIGINT >> (14 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 32768)) + 16384, 32767)::BIGINT >> (14 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS geo_hash, (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS d FROM both_sources)
SELECT geo_hash, substr(geo_hash, 1, 3) AS tile_prefix, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, utc_timestamp, device_id, latitude, longitude FROM tiled
