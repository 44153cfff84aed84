-- Up to twelve patients per search-box term, routed to email, phone or full name, in name order.
WITH t AS (
  SELECT request_seq, trim(json_extract_string(body, '$.term')) AS term FROM api_requests
  WHERE kind = 'search' AND json_valid(body) AND json_type(body) = 'OBJECT'
), r AS (
  SELECT request_seq, term,
         CASE WHEN contains(term, '@') THEN 'email'
              WHEN regexp_full_match(term, '[+0-9\s()-]+') THEN 'phone' ELSE 'name' END AS route
  FROM t WHERE term IS NOT NULL AND term <> ''
), m AS (
  SELECT r.request_seq, r.term, p.patient_id,
         row_number() OVER (PARTITION BY r.request_seq
                            ORDER BY p.first_name NULLS LAST, p.last_name NULLS LAST, p.patient_id) AS rank
  FROM r JOIN patients p ON
    CASE r.route WHEN 'email' THEN p.email
                 WHEN 'phone' THEN p.phone
                 ELSE concat(coalesce(p.first_name, ''), ' ', coalesce(p.last_name, '')) END
    ILIKE '%' || r.term || '%' ESCAPE '\'
)
SELECT request_seq, term, patient_id, CAST(rank AS INTEGER) AS rank FROM m WHERE rank <= 12
