-- Raw patient CSV values that do not fit the column types (lines parsed as CSV by header name).
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM import_lines),
hdr AS (
  SELECT file_name, list_transform(regexp_split_to_array(line, ','),
                                   lambda h: CASE WHEN h = 'phone_number' THEN 'phone' ELSE lower(trim(h)) END) AS header
  FROM lines WHERE line_no = 1
),
dat AS (
  SELECT l.file_name, l.line_no, h.header,
         CASE WHEN l.line = '' THEN NULL ELSE
           list_transform(regexp_extract_all(l.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
             lambda f: CASE WHEN regexp_full_match(f, '(?s)".*"') THEN replace(f[2:-2], '""', '"') ELSE f END)
         END AS fields
  FROM lines l LEFT JOIN hdr h USING (file_name) WHERE l.line_no > 1
),
shape AS (
  SELECT *, fields IS NOT NULL AND header IS NOT NULL AND len(fields) = len(header) AS ok FROM dat
),
vals AS (
  SELECT file_name, line_no, c.name AS column_name,
         fields[list_position(header, c.name)] AS v, c.lim AS lim
  FROM shape, (VALUES ('patient_id', NULL), ('first_name', 50), ('last_name', 50), ('date_of_birth', NULL),
                      ('gender', 10), ('phone', 15), ('email', 100), ('blood_group', 5),
                      ('emergency_contact', 15), ('created_at', NULL)) AS c(name, lim)
  WHERE ok AND list_position(header, c.name) IS NOT NULL
)
SELECT file_name, line_no, CAST(NULL AS VARCHAR) AS column_name, 'field_count' AS rule FROM shape WHERE NOT ok
UNION ALL
SELECT file_name, line_no, column_name, 'too_long' FROM vals WHERE v <> '' AND lim IS NOT NULL AND length(v) > lim
UNION ALL
SELECT file_name, line_no, column_name, 'unparsable' FROM vals WHERE v <> '' AND (
     (column_name = 'patient_id' AND NOT regexp_full_match(v, '-?[0-9]+'))
  OR (column_name = 'date_of_birth' AND (NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(v AS DATE) IS NULL))
  OR (column_name = 'created_at' AND (NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                                      OR TRY_CAST(replace(v, 'Z', '') AS TIMESTAMP) IS NULL)))
