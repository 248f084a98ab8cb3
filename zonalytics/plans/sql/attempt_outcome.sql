-- Outcome of every attempt: hit, miss, recovery, retry or dlq.
SELECT request_id, attempt_ts, retry_count, CASE WHEN cache_hit THEN 'hit' WHEN backend_ok AND retry_count = 0 THEN 'miss' WHEN backend_ok AND retry_count > 0 THEN 'recovery' WHEN retry_count + 1 < 3 THEN 'retry' ELSE 'dlq' END AS outcome FROM attempt_log
