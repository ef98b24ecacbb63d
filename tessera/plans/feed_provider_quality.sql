-- Per provider: rows, valid rows, missing accuracy, median accuracy.
WITH t AS (SELECT provider, accuracy_m, (device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND coalesce(geo_location.latitude BETWEEN -90 AND 90 AND geo_location.longitude BETWEEN -180 AND 180 AND NOT (isnan(geo_location.latitude) OR CAST(geo_location.latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(geo_location.longitude) OR CAST(geo_location.longitude AS VARCHAR) ILIKE '%nan%'), false)) AS ok FROM device_feed)
SELECT provider, count(*) AS rows, count(*) FILTER (WHERE ok) AS valid_rows, count(*) FILTER (WHERE ok AND accuracy_m IS NULL) AS null_accuracy, quantile_disc(accuracy_m, 0.5) FILTER (WHERE ok) AS median_accuracy_m FROM t GROUP BY provider
