-- Avro Location records with tile and hour from the path and a verdict.
SELECT path, lat AS latitude, lon AS longitude, regexp_extract(path, '([^/]+)/([0-9]{2})/([0-9]{2})\.([0-9]{2})\.([0-9]{2})/[^/]+\.avro$', 1) AS path_tile,
CAST(regexp_extract(path, '/([0-9]{2})/([0-9]{2})\.([0-9]{2})\.([0-9]{2})/[^/]+\.avro$', 1) AS INT) AS yy, CAST(regexp_extract(path, '/([0-9]{2})\.([0-9]{2})\.([0-9]{2})/[^/]+\.avro$', 1) AS INT) AS month,
CAST(regexp_extract(path, '\.([0-9]{2})\.([0-9]{2})/[^/]+\.avro$', 1) AS INT) AS day, CAST(regexp_extract(path, '\.([0-9]{2})/[^/]+\.avro$', 1) AS INT) AS hour,
CASE WHEN (isnan(lat) OR CAST(lat AS VARCHAR) ILIKE '%nan%') OR (isnan(lon) OR CAST(lon AS VARCHAR) ILIKE '%nan%') THEN 'nan_coordinate' WHEN lat NOT BETWEEN -90 AND 90 THEN 'latitude_out_of_range' WHEN lon NOT BETWEEN -180 AND 180 THEN 'longitude_out_of_range' END AS reject_reason FROM location_records
