-- Edges of every stored precision-7 tile, decoded bit by bit.
WITH t AS (SELECT DISTINCT geo_hash FROM hourly_positions), c AS (SELECT geo_hash, list_sum(list_transform(range(35), lambda j: CASE WHEN j % 2 = 0 THEN (((instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(geo_hash, j // 5 + 1, 1)) - 1) >> (4 - j % 5)) & 1) << (17 - j // 2) ELSE 0 END))::BIGINT AS ix, list_sum(list_transform(range(35), lambda j: CASE WHEN j % 2 = 1 THEN (((instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(geo_hash, j // 5 + 1, 1)) - 1) >> (4 - j % 5)) & 1) << (16 - j // 2) ELSE 0 END))::BIGINT AS iy FROM t)
SELECT geo_hash, iy * 180.0 / 131072 - 90 AS south, iy * 180.0 / 131072 - 90 + 180.0 / 131072 AS north, ix * 360.0 / 262144 - 180 AS west, ix * 360.0 / 262144 - 180 + 360.0 / 262144 AS east FROM c
