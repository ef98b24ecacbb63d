-- Per UTC day: raw and feed signals and devices, and devices in both.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), vf AS (
  SELECT utc_timestamp, device_id, geo_location.latitude AS latitude, geo_location.longitude AS longitude FROM device_feed
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND geo_location.latitude BETWEEN -90 AND 90 AND geo_location.longitude BETWEEN -180 AND 180 AND NOT (isnan(geo_location.latitude) OR CAST(geo_location.latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(geo_location.longitude) OR CAST(geo_location.longitude AS VARCHAR) ILIKE '%nan%')
), r AS (SELECT (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS date, device_id FROM vs), f AS (SELECT (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS date, device_id FROM vf),
d AS (SELECT date FROM r UNION SELECT date FROM f)
SELECT date, (SELECT count(*) FROM r WHERE r.date = d.date) AS raw_signals, (SELECT count(*) FROM f WHERE f.date = d.date) AS feed_signals,
(SELECT count(DISTINCT device_id) FROM r WHERE r.date = d.date) AS raw_devices, (SELECT count(DISTINCT device_id) FROM f WHERE f.date = d.date) AS feed_devices,
(SELECT count(*) FROM (SELECT DISTINCT device_id FROM r WHERE r.date = d.date INTERSECT SELECT DISTINCT device_id FROM f WHERE f.date = d.date)) AS both_devices FROM d
