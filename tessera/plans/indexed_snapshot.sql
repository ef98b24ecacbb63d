-- Valid signals numbered from 0 in (time, device, latitude, longitude) order.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
)
SELECT (row_number() OVER (ORDER BY utc_timestamp, device_id, latitude, longitude) - 1)::BIGINT AS signal_index, utc_timestamp, device_id, latitude, longitude FROM vs
