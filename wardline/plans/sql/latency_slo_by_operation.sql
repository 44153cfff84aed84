-- Exact p95/p99 latency and failure rate per backend and operation, each request once.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
s AS (
  SELECT backend, operation, CAST(count(*) AS BIGINT) AS requests,
         quantile_cont(duration_ms, 0.95) AS p95_ms,
         quantile_cont(duration_ms, 0.99) AS p99_ms,
         CAST(count(*) FILTER (WHERE status >= 400) AS DOUBLE) / count(*) AS failure_rate
  FROM r GROUP BY backend, operation
)
SELECT backend, operation, requests, p95_ms, p99_ms, failure_rate,
       p95_ms < 300 AS p95_pass, p99_ms < 600 AS p99_pass, failure_rate < 0.01 AS failure_pass,
       p95_ms < 300 AND p99_ms < 600 AND failure_rate < 0.01 AS passed
FROM s
