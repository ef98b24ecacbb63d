-- Devices per home tile (0-5 h UTC) and work tile (9-16 h UTC).
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), fixes AS (SELECT device_id, array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 32768)) + 16384, 32767)::BIGINT >> (14 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 32768)) + 16384, 32767)::BIGINT >> (14 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS tile, (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS d, CAST((((utc_timestamp) % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour FROM vs WHERE device_id <> '00000000-0000-0000-0000-000000000000'),
home AS (SELECT device_id, tile FROM (SELECT device_id, tile, row_number() OVER (PARTITION BY device_id ORDER BY count(DISTINCT d) DESC, count(*) DESC, tile) AS rn FROM fixes WHERE hour BETWEEN 0 AND 5 GROUP BY device_id, tile) WHERE rn = 1),
work AS (SELECT device_id, tile FROM (SELECT device_id, tile, row_number() OVER (PARTITION BY device_id ORDER BY count(DISTINCT d) DESC, count(*) DESC, tile) AS rn FROM fixes WHERE hour BETWEEN 9 AND 16 GROUP BY device_id, tile) WHERE rn = 1)
SELECT home.tile AS home_tile, work.tile AS work_tile, count(*) AS devices FROM home JOIN work USING (device_id) GROUP BY ALL
