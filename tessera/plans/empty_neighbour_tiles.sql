-- Unoccupied tiles next to occupied ones, with their occupied neighbour count.
WITH vs AS (
  SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
  WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90 AND "group".longitude BETWEEN -180 AND 180 AND NOT (isnan("group".latitude) OR CAST("group".latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan("group".longitude) OR CAST("group".longitude AS VARCHAR) ILIKE '%nan%')
), occ AS (SELECT array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 262144)) + 131072, 262143)::BIGINT >> (17 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 131072)) + 65536, 131071)::BIGINT >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS geo_hash, count(*) AS own_count FROM vs GROUP BY 1),
oc AS (SELECT *, list_sum(list_transform(range(35), lambda j: CASE WHEN j % 2 = 0 THEN (((instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(geo_hash, j // 5 + 1, 1)) - 1) >> (4 - j % 5)) & 1) << (17 - j // 2) ELSE 0 END))::BIGINT AS ix, list_sum(list_transform(range(35), lambda j: CASE WHEN j % 2 = 1 THEN (((instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(geo_hash, j // 5 + 1, 1)) - 1) >> (4 - j % 5)) & 1) << (16 - j // 2) ELSE 0 END))::BIGINT AS iy FROM occ),
nb AS (SELECT oc.geo_hash AS src, own_count, ((ix + dx) % 262144 + 262144) % 262144 AS nx, iy + dy AS ny FROM oc, (VALUES (0, 'N', 0, 1), (1, 'NE', 1, 1), (2, 'E', 1, 0), (3, 'SE', 1, -1), (4, 'S', 0, -1), (5, 'SW', -1, -1), (6, 'W', -1, 0), (7, 'NW', -1, 1)) AS o(position, direction, dx, dy) WHERE iy + dy BETWEEN 0 AND 131071),
ne AS (SELECT src, own_count, array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (nx >> (17 - (5*k+b)//2)) & 1 ELSE (ny >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS dst FROM nb)
SELECT dst AS geo_hash, count(*)::INT AS occupied_neighbours FROM ne WHERE dst NOT IN (SELECT geo_hash FROM occ) GROUP BY dst
