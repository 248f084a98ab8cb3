-- Per-minute metrics of the metric events the attempts emit; percentiles at rank ceil(p * n).
WITH e AS (
  SELECT date_trunc('minute', attempt_ts) AS ws, latency_s * 1000 AS latency,
         CASE WHEN cache_hit THEN 'hit' ELSE 'miss' END AS cache_status,
         CASE WHEN cache_hit OR coalesce(backend_ok, false) THEN retry_count ELSE retry_count + 1 END AS retries,
         CASE WHEN cache_hit OR coalesce(backend_ok, false) THEN 'success' ELSE 'error' END AS status
  FROM attempt_log
),
ranked AS (
  SELECT ws, latency, row_number() OVER (PARTITION BY ws ORDER BY latency) AS r, count(*) OVER (PARTITION BY ws) AS n
  FROM e WHERE latency IS NOT NULL
),
pct AS (
  SELECT ws, max(latency) FILTER (WHERE r = greatest(ceil(0.5 * n), 1)) AS p50_latency,
             max(latency) FILTER (WHERE r = greatest(ceil(0.95 * n), 1)) AS p95_latency
  FROM ranked GROUP BY ws
),
agg AS (
  SELECT ws, count(*) FILTER (WHERE status = 'success')::BIGINT AS throughput,
         (count(*) FILTER (WHERE cache_status = 'hit') / count(*))::DOUBLE AS hit_rate,
         (count(*) FILTER (WHERE retries > 0) / count(*))::DOUBLE AS retry_rate
  FROM e GROUP BY ws
)
SELECT agg.ws AS window_start, throughput, p50_latency, p95_latency, hit_rate, retry_rate
FROM agg LEFT JOIN pct USING (ws)
