-- Counter events per attempt: one per success, falla_temporal plus retry or dlq per failure.
WITH o AS (SELECT request_id, attempt_ts, latency_s, CASE WHEN cache_hit THEN 'hit' WHEN backend_ok AND retry_count = 0 THEN 'miss' WHEN backend_ok AND retry_count > 0 THEN 'recovery' WHEN retry_count + 1 < 3 THEN 'retry' ELSE 'dlq' END AS outcome FROM attempt_log)
SELECT request_id, attempt_ts, outcome AS event, latency_s FROM o WHERE outcome IN ('hit', 'miss', 'recovery')
UNION ALL SELECT request_id, attempt_ts, 'falla_temporal', NULL::DOUBLE FROM o WHERE outcome IN ('retry', 'dlq')
UNION ALL SELECT request_id, attempt_ts, outcome, NULL::DOUBLE FROM o WHERE outcome IN ('retry', 'dlq')
