-- Every POI's first failing coordinate test, or its precision-7 tile.
SELECT poi_id, CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null_coordinate' WHEN (isnan(latitude) OR CAST(latitude AS VARCHAR) ILIKE '%nan%') OR (isnan(longitude) OR CAST(longitude AS VARCHAR) ILIKE '%nan%') THEN 'nan_coordinate' WHEN latitude NOT BETWEEN -90 AND 90 THEN 'latitude_out_of_range' WHEN longitude NOT BETWEEN -180 AND 180 THEN 'longitude_out_of_range' END AS reject_reason,
CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (isnan(latitude) OR CAST(latitude AS VARCHAR) ILIKE '%nan%') AND NOT (isnan(longitude) OR CAST(longitude AS VARCHAR) ILIKE '%nan%') THEN array_to_string(list_transform(range(7), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum(list_transform(range(5), lambda b: (CASE WHEN (5*k+b) % 2 = 0 THEN (least(floor((longitude) / (360.0 / 262144)) + 131072, 262143)::BIGINT >> (17 - (5*k+b)//2)) & 1 ELSE (least(floor((latitude) / (180.0 / 131072)) + 65536, 131071)::BIGINT >> (16 - (5*k+b)//2)) & 1 END) << (4-b)))::INT, 1)), '') END AS geo_hash FROM pois
