-- POIs whose number of stored positions within 60 m differs after merging the feed into the store.
WITH vs AS (
  SELECT utc_timestamp, device_id, geo_location.latitude AS latitude, geo_location.longitude AS longitude FROM device_feed
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND geo_location.latitude BETWEEN -90 AND 90 AND geo_location.longitude BETWEEN -180 AND 180 AND NOT (isnan(geo_location.latitude) OR CAST(geo_location.latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(geo_location.longitude) OR CAST(geo_location.longitude AS VARCHAR) ILIKE '%nan%')
), k AS (SELECT *, array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 262144)) + 131072, 262143)::BIGINT >> (17 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 131072)) + 65536, 131071)::BIGINT >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS geo_hash, (DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER)) AS d, CAST((((utc_timestamp) % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour FROM vs),
n AS (SELECT geo_hash, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, hour, device_id, utc_timestamp, latitude, longitude, 0 AS s FROM k),
u AS (SELECT geo_hash, year, month, day, hour, device_id, utc_timestamp, latitude, longitude, 1 AS s FROM hourly_positions UNION ALL SELECT * FROM n),
merged AS (SELECT geo_hash, year, month, day, hour, device_id, utc_timestamp, latitude, longitude, substr(geo_hash, 1, 3) AS tile_prefix FROM (
  SELECT *, row_number() OVER (PARTITION BY geo_hash, year, month, day, hour, device_id ORDER BY utc_timestamp DESC, latitude DESC, longitude DESC, s DESC) AS rn FROM u) WHERE rn = 1),
vp AS (
  SELECT poi_id, name, category, latitude, longitude FROM pois WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (isnan(latitude) OR CAST(latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(longitude) OR CAST(longitude AS VARCHAR) ILIKE '%nan%')
),
before AS (SELECT vp.poi_id, count(*) AS n FROM vp, hourly_positions h WHERE (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(h.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(h.latitude)) * pow(sin(radians(h.longitude - vp.longitude) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(h.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(h.latitude)) * pow(sin(radians(h.longitude - vp.longitude) / 2), 2))))) <= 60 GROUP BY 1),
after AS (SELECT vp.poi_id, count(*) AS n FROM vp, merged h WHERE (2 * 6371000 * atan2(sqrt(least(1.0, pow(sin(radians(h.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(h.latitude)) * pow(sin(radians(h.longitude - vp.longitude) / 2), 2))), sqrt(1 - least(1.0, pow(sin(radians(h.latitude - vp.latitude) / 2), 2) + cos(radians(vp.latitude)) * cos(radians(h.latitude)) * pow(sin(radians(h.longitude - vp.longitude) / 2), 2))))) <= 60 GROUP BY 1)
SELECT vp.poi_id, coalesce(b.n, 0) AS count_before, coalesce(a.n, 0) AS count_after FROM vp LEFT JOIN before b USING (poi_id) LEFT JOIN after a USING (poi_id)
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)
