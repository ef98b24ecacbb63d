-- Runs of fixes in one precision-7 tile with gaps of at most 30 minutes.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), fx AS (SELECT DISTINCT device_id, utc_timestamp, latitude, longitude FROM vs WHERE device_id <> '00000000-0000-0000-0000-000000000000'), g AS (SELECT *, array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 262144)) + 131072, 262143)::BIGINT >> (17 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 131072)) + 65536, 131071)::BIGINT >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS geo_hash FROM fx),
o AS (SELECT *, lag(utc_timestamp) OVER w AS pt, lag(geo_hash) OVER w AS pg FROM g WINDOW w AS (PARTITION BY device_id ORDER BY utc_timestamp, latitude, longitude)),
f AS (SELECT *, sum(CASE WHEN pt IS NULL OR utc_timestamp - pt > 1800000 OR pg <> geo_hash THEN 1 ELSE 0 END) OVER (PARTITION BY device_id ORDER BY utc_timestamp, latitude, longitude ROWS UNBOUNDED PRECEDING) AS s FROM o)
SELECT device_id, any_value(geo_hash) AS geo_hash, min(utc_timestamp) AS start_ms, max(utc_timestamp) AS end_ms, count(*) AS fixes FROM f GROUP BY device_id, s
