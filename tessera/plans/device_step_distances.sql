-- Consecutive fix pairs per device with distance and speed.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), fx AS (SELECT DISTINCT device_id, utc_timestamp, latitude, longitude FROM vs WHERE device_id <> '00000000-0000-0000-0000-000000000000'), o AS (SELECT *, row_number() OVER w AS rn, lag(utc_timestamp) OVER w AS pt, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo FROM fx WINDOW w AS (PARTITION BY device_id ORDER BY utc_timestamp, latitude, longitude))
SELECT device_id, (rn - 1)::INT AS step_no, pt AS from_ms, utc_timestamp AS to_ms, (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(latitude - pla) / 2), 2) + cos(radians(pla)) * cos(radians(latitude)) * pow(sin(radians(longitude - plo) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(latitude - pla) / 2), 2) + cos(radians(pla)) * cos(radians(latitude)) * pow(sin(radians(longitude - plo) / 2), 2))))) AS distance_m, CASE WHEN utc_timestamp <> pt THEN (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(latitude - pla) / 2), 2) + cos(radians(pla)) * cos(radians(latitude)) * pow(sin(radians(longitude - plo) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(latitude - pla) / 2), 2) + cos(radians(pla)) * cos(radians(latitude)) * pow(sin(radians(longitude - plo) / 2), 2))))) / ((utc_timestamp - pt) / 1000.0) END AS speed_mps FROM o WHERE pt IS NOT NULL
