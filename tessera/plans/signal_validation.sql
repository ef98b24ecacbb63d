-- Raw rows failing validation with the first reason.
SELECT * FROM (SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude,
CASE WHEN "group" IS NULL THEN 'null_location' WHEN device_id IS NULL THEN 'null_device' WHEN utc_timestamp IS NULL THEN 'null_time'
WHEN "group".latitude IS NULL OR "group".longitude IS NULL THEN 'null_coordinate' WHEN (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') OR (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%') THEN 'nan_coordinate'
WHEN "group".latitude NOT BETWEEN -90 AND 90 THEN 'latitude_out_of_range' WHEN "group".longitude NOT BETWEEN -180 AND 180 THEN 'longitude_out_of_range' END AS reject_reason FROM signal_raw) WHERE reject_reason IS NOT NULL
