-- Existing neighbours of every stored tile, clockwise from north.
WITH t AS (SELECT DISTINCT geo_hash FROM hourly_positions), c AS (SELECT geo_hash, list_sum(list_transform(range(35), lambda j: CASE WHEN j % 2 = 0 THEN (((instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(geo_hash, j // 5 + 1, 1)) - 1) >> (4 - j % 5)) & 1) << (17 - j // 2) ELSE 0 END))::BIGINT AS ix, list_sum(list_transform(range(35), lambda j: CASE WHEN j % 2 = 1 THEN (((instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(geo_hash, j // 5 + 1, 1)) - 1) >> (4 - j % 5)) & 1) << (16 - j // 2) ELSE 0 END))::BIGINT AS iy FROM t),
n AS (SELECT geo_hash, position, direction, ((ix + dx) % 262144 + 262144) % 262144 AS nx, iy + dy AS ny FROM c, (VALUES (0, 'N', 0, 1), (1, 'NE', 1, 1), (2, 'E', 1, 0), (3, 'SE', 1, -1), (4, 'S', 0, -1), (5, 'SW', -1, -1), (6, 'W', -1, 0), (7, 'NW', -1, 1)) AS o(position, direction, dx, dy))
SELECT geo_hash, position, direction, array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (nx >> (17 - (5*k+b)//2)) & 1 ELSE (ny >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') AS neighbor FROM n WHERE ny BETWEEN 0 AND 131071
