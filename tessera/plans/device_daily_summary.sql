-- Per device and UTC day: signals, tiles, time and latitude range.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
)
SELECT device_id, (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS date, count(*) AS signal_count, count(DISTINCT array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 262144)) + 131072, 262143)::BIGINT >> (17 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 131072)) + 65536, 131071)::BIGINT >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '')) AS tile_count, min(utc_timestamp) AS first_ms, max(utc_timestamp) AS last_ms, min(latitude) AS min_latitude, max(latitude) AS max_latitude FROM vs GROUP BY ALL
