-- Dead-lettered attempts (repeated lines once) with the request's parameters.
WITH d AS (SELECT DISTINCT * FROM attempt_log)
SELECT request_id, attempt_ts AS dlq_ts, retry_count + 1 AS retry_count, query_type, zone_id, conf, zone_b, bins
FROM d WHERE CASE WHEN cache_hit THEN 'hit' WHEN backend_ok AND retry_count = 0 THEN 'miss' WHEN backend_ok AND retry_count > 0 THEN 'recovery' WHEN retry_count + 1 < 3 THEN 'retry' ELSE 'dlq' END = 'dlq'
