-- Every uploaded line with parsed coordinates or a reject reason.
WITH p AS (SELECT line_id, source_file, line_no, string_split(regexp_replace(line, '^\x{FEFF}', ''), ';') AS parts FROM point_lines),
f AS (SELECT *, len(parts) AS nf, regexp_replace(coalesce(parts[1], ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS f1, regexp_replace(coalesce(parts[2], ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS f2 FROM p),
r AS (SELECT *, CASE WHEN nf < 2 OR f1 = '' OR f2 = '' THEN 'missing_field'
  WHEN NOT regexp_full_match(f1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR NOT regexp_full_match(f2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_a_number'
  WHEN TRY_CAST(f1 AS DOUBLE) NOT BETWEEN -90 AND 90 OR TRY_CAST(f2 AS DOUBLE) NOT BETWEEN -180 AND 180 THEN 'out_of_range' END AS reject_reason FROM f)
SELECT line_id, source_file, line_no, CASE WHEN reject_reason IS NULL THEN TRY_CAST(f1 AS DOUBLE) END AS latitude, CASE WHEN reject_reason IS NULL THEN TRY_CAST(f2 AS DOUBLE) END AS longitude, reject_reason FROM r
