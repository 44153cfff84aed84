-- New patient ids for add_patient requests: largest stored id plus rank by request_seq.
SELECT request_seq,
       CAST((SELECT coalesce(max(patient_id), 0) FROM patients)
            + row_number() OVER (ORDER BY request_seq) AS BIGINT) AS patient_id
FROM api_requests WHERE kind = 'add_patient'
