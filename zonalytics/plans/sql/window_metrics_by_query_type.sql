-- Per (minute, raw query type): rows, successes, hit and retry rates, p95 at rank ceil(0.95 n).
WITH raw AS (
  SELECT kafka_partition, kafka_offset, msg_value, coalesce(json_valid(msg_value) AND json_type(msg_value) = 'OBJECT', false) AS ok FROM metric_log
),
dm AS (
  SELECT kafka_partition, kafka_offset, msg_value,
         CASE WHEN ok AND json_type(msg_value, '$.timestamp') = 'VARCHAR'
              THEN try_cast(json_extract_string(msg_value, '$.timestamp') AS TIMESTAMP) END AS timestamp,
         CASE WHEN ok AND json_type(msg_value, '$.query_type') = 'VARCHAR' THEN json_extract_string(msg_value, '$.query_type') END AS query_type,
         CASE WHEN ok AND json_type(msg_value, '$.latency') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(msg_value, '$.latency')::DOUBLE END AS latency,
         CASE WHEN ok AND json_type(msg_value, '$.cache_status') = 'VARCHAR' THEN json_extract_string(msg_value, '$.cache_status') END AS cache_status,
         CASE WHEN ok AND json_type(msg_value, '$.retries') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(msg_value, '$.retries') AS INTEGER) END AS retries,
         CASE WHEN ok AND json_type(msg_value, '$.status') = 'VARCHAR' THEN json_extract_string(msg_value, '$.status') END AS status
  FROM raw
),
e AS (SELECT date_trunc('minute', timestamp) AS ws, query_type, latency, cache_status, retries, status FROM dm WHERE timestamp IS NOT NULL),
ranked AS (
  SELECT ws, query_type, latency, row_number() OVER (PARTITION BY ws, query_type ORDER BY latency) AS r,
         count(*) OVER (PARTITION BY ws, query_type) AS n
  FROM e WHERE latency IS NOT NULL
),
pct AS (SELECT ws, query_type, max(latency) FILTER (WHERE r = greatest(ceil(0.95 * n), 1)) AS p95_latency FROM ranked GROUP BY ALL),
agg AS (
  SELECT ws, query_type, count(*)::BIGINT AS rows, count(*) FILTER (WHERE status = 'success')::BIGINT AS throughput,
         (count(*) FILTER (WHERE cache_status = 'hit') / count(*))::DOUBLE AS hit_rate,
         (count(*) FILTER (WHERE retries > 0) / count(*))::DOUBLE AS retry_rate
  FROM e GROUP BY ALL
)
SELECT agg.ws AS window_start, agg.query_type, rows, throughput, hit_rate, retry_rate, p95_latency
FROM agg LEFT JOIN pct ON agg.ws = pct.ws AND agg.query_type IS NOT DISTINCT FROM pct.query_type
