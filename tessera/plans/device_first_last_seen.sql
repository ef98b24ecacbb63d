-- Device register over the store and the valid raw load.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), u AS (SELECT device_id, utc_timestamp, true AS s FROM hourly_positions UNION ALL SELECT device_id, utc_timestamp, false FROM vs)
SELECT device_id, min(utc_timestamp) AS first_ms, max(utc_timestamp) AS last_ms, count(DISTINCT (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER))) AS active_days, bool_or(s) AS in_store FROM u GROUP BY device_id
