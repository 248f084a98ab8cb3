-- Interpolated p50/p95 of success latency (null as 0), 0 without successes.
WITH c AS (
  SELECT received_at, sender, coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT', false) AS decoded, body FROM counter_log
),
d AS (
  SELECT received_at, sender, decoded,
         CASE WHEN decoded THEN try(json_extract_string(body, '$.evento')) END AS event,
         CASE WHEN decoded AND try(json_type(body, '$.latencia')) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try(json_extract(body, '$.latencia')::DOUBLE) END AS latency_s
  FROM c
)
SELECT coalesce(quantile_cont(coalesce(latency_s, 0), 0.5), 0)::DOUBLE AS p50_s,
       coalesce(quantile_cont(coalesce(latency_s, 0), 0.95), 0)::DOUBLE AS p95_s
FROM d WHERE decoded AND event IN ('hit', 'miss', 'recovery')
