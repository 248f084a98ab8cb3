-- Metric records whose timestamp cannot be read.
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
)
SELECT kafka_partition, kafka_offset, msg_value FROM dm WHERE timestamp IS NULL
