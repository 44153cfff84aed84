-- Cumulative latency histogram per backend, operation and status, each request once.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log)
SELECT backend, operation, status,
       CAST(count(*) FILTER (WHERE duration_ms / 1000.0 <= 0.05) AS BIGINT) AS le_0_05,
       CAST(count(*) FILTER (WHERE duration_ms / 1000.0 <= 0.1) AS BIGINT) AS le_0_1,
       CAST(count(*) FILTER (WHERE duration_ms / 1000.0 <= 0.5) AS BIGINT) AS le_0_5,
       CAST(count(*) FILTER (WHERE duration_ms / 1000.0 <= 1) AS BIGINT) AS le_1,
       CAST(count(*) FILTER (WHERE duration_ms / 1000.0 <= 2) AS BIGINT) AS le_2,
       CAST(count(*) FILTER (WHERE duration_ms / 1000.0 <= 5) AS BIGINT) AS le_5,
       CAST(count(*) AS BIGINT) AS le_inf,
       sum(duration_ms / 1000.0) AS sum_seconds,
       CAST(count(*) AS BIGINT) AS count
FROM r GROUP BY backend, operation, status
