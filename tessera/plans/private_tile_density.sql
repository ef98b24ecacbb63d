-- Signals and devices per tile, sparse tiles merged upwards until ten devices share one.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
),
r7 AS (SELECT lower(trim(device_id, E' \t\n\x0b\x0c\r')) AS device_id, array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 262144)) + 131072, 262143)::BIGINT >> (17 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 131072)) + 65536, 131071)::BIGINT >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS tile FROM vs),
s7 AS (SELECT tile AS geo_hash, 7 AS precision, count(*) AS signal_count, count(DISTINCT device_id) AS device_count FROM r7 GROUP BY tile HAVING count(DISTINCT device_id) >= 10),
r6 AS (SELECT device_id, substr(tile, 1, 6) AS tile FROM r7 WHERE tile NOT IN (SELECT geo_hash FROM s7)),
s6 AS (SELECT tile AS geo_hash, 6 AS precision, count(*) AS signal_count, count(DISTINCT device_id) AS device_count FROM r6 GROUP BY tile HAVING count(DISTINCT device_id) >= 10),
r5 AS (SELECT device_id, substr(tile, 1, 5) AS tile FROM r6 WHERE tile NOT IN (SELECT geo_hash FROM s6)),
s5 AS (SELECT tile AS geo_hash, 5 AS precision, count(*) AS signal_count, count(DISTINCT device_id) AS device_count FROM r5 GROUP BY tile HAVING count(DISTINCT device_id) >= 10),
r4 AS (SELECT device_id, substr(tile, 1, 4) AS tile FROM r5 WHERE tile NOT IN (SELECT geo_hash FROM s5)),
s4 AS (SELECT tile AS geo_hash, 4 AS precision, count(*) AS signal_count, count(DISTINCT device_id) AS device_count FROM r4 GROUP BY tile HAVING count(DISTINCT device_id) >= 10),
r3 AS (SELECT device_id, substr(tile, 1, 3) AS tile FROM r4 WHERE tile NOT IN (SELECT geo_hash FROM s4)),
s3 AS (SELECT tile AS geo_hash, 3 AS precision, count(*) AS signal_count, count(DISTINCT device_id) AS device_count FROM r3 GROUP BY tile HAVING count(DISTINCT device_id) >= 10),
r2 AS (SELECT device_id, substr(tile, 1, 2) AS tile FROM r3 WHERE tile NOT IN (SELECT geo_hash FROM s3)),
s2 AS (SELECT tile AS geo_hash, 2 AS precision, count(*) AS signal_count, count(DISTINCT device_id) AS device_count FROM r2 GROUP BY tile HAVING count(DISTINCT device_id) >= 10),
r1 AS (SELECT device_id, substr(tile, 1, 1) AS tile FROM r2 WHERE tile NOT IN (SELECT geo_hash FROM s2)),
s1 AS (SELECT tile AS geo_hash, 1 AS precision, count(*) AS signal_count, count(DISTINCT device_id) AS device_count FROM r1 GROUP BY tile HAVING count(DISTINCT device_id) >= 10)
SELECT * FROM s7 UNION ALL SELECT * FROM s6 UNION ALL SELECT * FROM s5 UNION ALL SELECT * FROM s4 UNION ALL SELECT * FROM s3 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s1
