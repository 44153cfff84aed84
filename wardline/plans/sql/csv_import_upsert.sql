-- Patients after upserting the good CSV lines by patient_id, the last line (file, line) winning.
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
ok AS (
  SELECT * FROM dat WHERE fields IS NOT NULL AND header IS NOT NULL AND len(fields) = len(header)
),
typed AS (
  SELECT file_name, line_no,
         nullif(fields[list_position(header, 'patient_id')], '') AS pid_raw,
         nullif(fields[list_position(header, 'first_name')], '') AS first_name,
         nullif(fields[list_position(header, 'last_name')], '') AS last_name,
         nullif(fields[list_position(header, 'date_of_birth')], '') AS dob_raw,
         nullif(fields[list_position(header, 'gender')], '') AS gender,
         nullif(fields[list_position(header, 'phone')], '') AS phone,
         nullif(fields[list_position(header, 'email')], '') AS email,
         nullif(fields[list_position(header, 'address')], '') AS address,
         nullif(fields[list_position(header, 'blood_group')], '') AS blood_group,
         nullif(fields[list_position(header, 'emergency_contact')], '') AS emergency_contact,
         nullif(fields[list_position(header, 'created_at')], '') AS created_raw
  FROM ok
),
good AS (
  SELECT *, CAST(pid_raw AS BIGINT) AS patient_id,
         CASE WHEN dob_raw IS NULL THEN NULL ELSE TRY_CAST(dob_raw AS DATE) END AS date_of_birth,
         CASE WHEN regexp_full_match(created_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN TRY_CAST(replace(created_raw, 'Z', '') AS TIMESTAMP) END AS created_at
  FROM typed
  WHERE regexp_full_match(pid_raw, '-?[0-9]+')
    AND (dob_raw IS NULL OR (regexp_full_match(dob_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(dob_raw AS DATE) IS NOT NULL))
),
last AS (
  SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM patients WHERE patient_id NOT IN (SELECT patient_id FROM last)
UNION ALL
SELECT patient_id, first_name, last_name, date_of_birth, gender, phone, email, address, blood_group,
       emergency_contact, created_at FROM last
