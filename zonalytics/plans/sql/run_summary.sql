-- The nine-field run report, rounded half-even on the scaled value.
WITH c AS (
  SELECT received_at, sender, coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT', false) AS decoded, body FROM counter_log
),
d AS (
  SELECT received_at, sender, decoded,
         CASE WHEN decoded THEN try(json_extract_string(body, '$.evento')) END AS event,
         CASE WHEN decoded AND try(json_type(body, '$.latencia')) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try(json_extract(body, '$.latencia')::DOUBLE) END AS latency_s
  FROM c
),
s AS (SELECT coalesce(latency_s, 0) AS l FROM d WHERE decoded AND event IN ('hit', 'miss', 'recovery'))
SELECT round_even((SELECT count(*) FROM s) / 50.0, 2)::DOUBLE AS throughput,
       coalesce(round_even((SELECT quantile_cont(l, 0.5) FROM s) * 10000, 0) / 10000, 0)::DOUBLE AS p50_s,
       coalesce(round_even((SELECT quantile_cont(l, 0.95) FROM s) * 10000, 0) / 10000, 0)::DOUBLE AS p95_s,
       (SELECT count(*) FROM s)::BIGINT AS successes,
       (SELECT count(*) FROM d WHERE decoded AND event = 'hit')::BIGINT AS hits,
       (SELECT count(*) FROM d WHERE decoded AND event = 'miss')::BIGINT AS misses,
       (SELECT count(*) FROM d WHERE decoded AND event = 'recovery')::BIGINT AS recoveries,
       (SELECT count(*) FROM d WHERE decoded AND event = 'retry')::BIGINT AS retries,
       (SELECT count(*) FROM d WHERE decoded AND event = 'dlq')::BIGINT AS dlq_count
