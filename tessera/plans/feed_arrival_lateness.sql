-- Per UTC event day: feed rows, rows over an hour and a day late, worst delay.
SELECT (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS date, count(*) AS rows, count(*) FILTER (WHERE received_ms - utc_timestamp > 3600000) AS late_hour, count(*) FILTER (WHERE received_ms - utc_timestamp > 86400000) AS late_day, max(received_ms - utc_timestamp) AS max_lag_ms FROM device_feed WHERE utc_timestamp IS NOT NULL GROUP BY 1
