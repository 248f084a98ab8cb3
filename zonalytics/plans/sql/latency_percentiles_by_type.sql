-- Exact interpolated p50/p95 of success latency (null as 0) per raw query type.
SELECT query_type, count(*)::BIGINT AS successes,
       quantile_cont(coalesce(latency_s, 0), 0.5) AS p50_s, quantile_cont(coalesce(latency_s, 0), 0.95) AS p95_s
FROM attempt_log WHERE CASE WHEN cache_hit THEN 'hit' WHEN backend_ok AND retry_count = 0 THEN 'miss' WHEN backend_ok AND retry_count > 0 THEN 'recovery' WHEN retry_count + 1 < 3 THEN 'retry' ELSE 'dlq' END IN ('hit', 'miss', 'recovery')
GROUP BY query_type
