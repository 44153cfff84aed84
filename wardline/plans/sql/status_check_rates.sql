-- Share of requests answered with 201 (adds) or 200 (others), per backend and operation.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log)
SELECT backend, operation, CAST(count(*) AS BIGINT) AS checks,
       CAST(count(*) FILTER (WHERE status = CASE WHEN starts_with(operation, 'add_') THEN 201 ELSE 200 END) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE status = CASE WHEN starts_with(operation, 'add_') THEN 201 ELSE 200 END) AS DOUBLE) / count(*) AS pass_rate
FROM r GROUP BY backend, operation
