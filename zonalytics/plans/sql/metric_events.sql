-- One metric event per attempt; failures carry the raised count.
SELECT attempt_ts AS timestamp, query_type, latency_s * 1000 AS latency,
       CASE WHEN cache_hit THEN 'hit' ELSE 'miss' END AS cache_status,
       CASE WHEN cache_hit OR coalesce(backend_ok, false) THEN retry_count ELSE retry_count + 1 END AS retries,
       CASE WHEN cache_hit OR coalesce(backend_ok, false) THEN 'success' ELSE 'error' END AS status
FROM attempt_log
