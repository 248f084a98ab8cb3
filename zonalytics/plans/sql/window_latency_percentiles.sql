-- Per-minute latency at rank ceil(p * n), p = 0.5 and 0.95.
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
e AS (SELECT date_trunc('minute', timestamp) AS ws, latency FROM dm WHERE timestamp IS NOT NULL),
ranked AS (
  SELECT ws, latency, row_number() OVER (PARTITION BY ws ORDER BY latency) AS r, count(*) OVER (PARTITION BY ws) AS n
  FROM e WHERE latency IS NOT NULL
),
pct AS (
  SELECT ws, max(latency) FILTER (WHERE r = greatest(ceil(0.5 * n), 1)) AS p50_latency,
             max(latency) FILTER (WHERE r = greatest(ceil(0.95 * n), 1)) AS p95_latency
  FROM ranked GROUP BY ws
)
SELECT w.ws AS window_start, p50_latency, p95_latency FROM (SELECT DISTINCT ws FROM e) w LEFT JOIN pct USING (ws)
