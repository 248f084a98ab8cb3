-- Per request id: attempts (repeated lines once), times, highest count, answered, dead-lettered, last outcome.
WITH d AS (SELECT DISTINCT * FROM attempt_log WHERE request_id IS NOT NULL),
o AS (SELECT *, CASE WHEN cache_hit THEN 'hit' WHEN backend_ok AND retry_count = 0 THEN 'miss' WHEN backend_ok AND retry_count > 0 THEN 'recovery' WHEN retry_count + 1 < 3 THEN 'retry' ELSE 'dlq' END AS outcome FROM d)
SELECT request_id, count(*)::BIGINT AS attempts, min(attempt_ts) AS first_ts, max(attempt_ts) AS last_ts,
       max(retry_count) AS max_retry, bool_or(outcome IN ('hit', 'miss', 'recovery')) AS answered,
       bool_or(outcome = 'dlq') AS dead_lettered,
       arg_max(outcome, (attempt_ts, retry_count, outcome)) AS final
FROM o GROUP BY request_id
