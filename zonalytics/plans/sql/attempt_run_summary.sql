-- Nine-field report over the counter events the attempts emit.
WITH o AS (SELECT latency_s, CASE WHEN cache_hit THEN 'hit' WHEN backend_ok AND retry_count = 0 THEN 'miss' WHEN backend_ok AND retry_count > 0 THEN 'recovery' WHEN retry_count + 1 < 3 THEN 'retry' ELSE 'dlq' END AS outcome FROM attempt_log),
s AS (SELECT coalesce(latency_s, 0) AS l FROM o WHERE outcome IN ('hit', 'miss', 'recovery'))
SELECT round_even((SELECT count(*) FROM s) / 50.0, 2)::DOUBLE AS throughput,
       coalesce(round_even((SELECT quantile_cont(l, 0.5) FROM s) * 10000, 0) / 10000, 0)::DOUBLE AS p50_s,
       coalesce(round_even((SELECT quantile_cont(l, 0.95) FROM s) * 10000, 0) / 10000, 0)::DOUBLE AS p95_s,
       (SELECT count(*) FROM s)::BIGINT AS successes,
       (SELECT count(*) FROM o WHERE outcome = 'hit')::BIGINT AS hits,
       (SELECT count(*) FROM o WHERE outcome = 'miss')::BIGINT AS misses,
       (SELECT count(*) FROM o WHERE outcome = 'recovery')::BIGINT AS recoveries,
       (SELECT count(*) FROM o WHERE outcome = 'retry')::BIGINT AS retries,
       (SELECT count(*) FROM o WHERE outcome = 'dlq')::BIGINT AS dlq_count
