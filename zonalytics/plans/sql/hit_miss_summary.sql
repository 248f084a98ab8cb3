-- Hits, misses and all decoded posts.
WITH c AS (
  SELECT received_at, sender, coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT', false) AS decoded, body FROM counter_log
),
d AS (
  SELECT received_at, sender, decoded,
         CASE WHEN decoded THEN try(json_extract_string(body, '$.evento')) END AS event,
         CASE WHEN decoded AND try(json_type(body, '$.latencia')) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try(json_extract(body, '$.latencia')::DOUBLE) END AS latency_s
  FROM c
)
SELECT count(*) FILTER (WHERE event = 'hit')::BIGINT AS hits, count(*) FILTER (WHERE event = 'miss')::BIGINT AS misses,
       count(*)::BIGINT AS total
FROM d WHERE decoded
