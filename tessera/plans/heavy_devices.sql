-- Devices with at least 1% of valid signals.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), c AS (SELECT device_id, count(*) AS n FROM vs GROUP BY 1)
SELECT device_id, n AS approx_signals, n / (SELECT count(*) FROM vs) AS share FROM c WHERE n >= 0.01 * (SELECT count(*) FROM vs)
