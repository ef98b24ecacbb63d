-- UTC date, parts and folder labels of each distinct signal time.
WITH t AS (SELECT DISTINCT utc_timestamp FROM signal_raw WHERE utc_timestamp IS NOT NULL), d AS (SELECT utc_timestamp, (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS dd, CAST((((utc_timestamp) % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour FROM t)
SELECT utc_timestamp, strftime(dd, '%Y-%m-%d') AS date, year(dd)::INT AS year, month(dd)::INT AS month, day(dd)::INT AS day, hour,
printf('%02d/%02d.%02d.%02d', year(dd) % 100, month(dd), day(dd), hour) AS label_padded, printf('%d/%d.%d.%d', year(dd), month(dd), day(dd), hour) AS label_plain FROM d
