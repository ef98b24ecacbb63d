-- Sessions of distinct valid feed events per device with gaps of at most 30 minutes.
WITH ev AS (
  SELECT device_id, utc_timestamp, geo_location.latitude AS latitude, geo_location.longitude AS longitude, min(received_ms) AS first_ms FROM device_feed
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND geo_location.latitude BETWEEN -90 AND 90 AND geo_location.longitude BETWEEN -180 AND 180 AND NOT (isnan(geo_location.latitude) OR CAST(geo_location.latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(geo_location.longitude) OR CAST(geo_location.longitude AS VARCHAR) ILIKE '%nan%') GROUP BY ALL
), e AS (SELECT * FROM ev WHERE device_id <> '00000000-0000-0000-0000-000000000000'),
o AS (SELECT *, lag(utc_timestamp) OVER (PARTITION BY device_id ORDER BY utc_timestamp, latitude, longitude) AS pt FROM e),
f AS (SELECT *, sum(CASE WHEN pt IS NULL OR utc_timestamp - pt > 1800000 THEN 1 ELSE 0 END) OVER (PARTITION BY device_id ORDER BY utc_timestamp, latitude, longitude ROWS UNBOUNDED PRECEDING) AS s FROM o)
SELECT device_id, min(utc_timestamp) AS start_ms, max(utc_timestamp) AS end_ms, count(*) AS events FROM f GROUP BY device_id, s
