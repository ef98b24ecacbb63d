-- Counts of precision-6 tile changes between consecutive fixes.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), fx AS (SELECT DISTINCT device_id, utc_timestamp, latitude, longitude FROM vs WHERE device_id <> '00000000-0000-0000-0000-000000000000'), g AS (SELECT *, array_to_string(list_transform(range(6), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 32768)) + 16384, 32767)::BIGINT >> (14 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 32768)) + 16384, 32767)::BIGINT >> (14 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS t FROM fx), o AS (SELECT *, lag(t) OVER (PARTITION BY device_id ORDER BY utc_timestamp, latitude, longitude) AS pt FROM g)
SELECT pt AS from_tile, t AS to_tile, count(*) AS transitions, count(DISTINCT device_id) AS devices FROM o WHERE pt IS NOT NULL AND pt <> t GROUP BY ALL
