-- Attempts and interpolated p50/p95 latency per raw query type and outcome.
WITH o AS (
  SELECT query_type, latency_s,
         CASE WHEN cache_hit THEN 'hit' WHEN backend_ok AND retry_count = 0 THEN 'miss' WHEN backend_ok AND retry_count > 0 THEN 'recovery'
              WHEN retry_count + 1 < 3 THEN 'retry' ELSE 'dlq' END AS outcome
  FROM attempt_log
)
SELECT query_type, outcome, count(*)::BIGINT AS attempts,
       quantile_cont(latency_s, 0.5) AS p50_s, quantile_cont(latency_s, 0.95) AS p95_s
FROM o GROUP BY query_type, outcome
