-- Metric records whose window ended at or before the latest earlier event time minus one minute.
WITH raw AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, msg_value,
         coalesce(json_valid(msg_value) AND try(json_type(msg_value)) = 'OBJECT', false) AS ok FROM metric_log
),
dm AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, msg_value,
         CASE WHEN ok AND try(json_type(msg_value, '$.timestamp')) = 'VARCHAR'
              THEN try_cast(try(json_extract_string(msg_value, '$.timestamp')) AS TIMESTAMP) END AS timestamp
  FROM raw
),
seen AS (
  SELECT *, max(timestamp) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM dm
)
SELECT kafka_partition, kafka_offset, kafka_ts, timestamp, msg_value FROM seen
WHERE timestamp IS NOT NULL AND latest IS NOT NULL
  AND date_trunc('minute', timestamp) + INTERVAL 1 MINUTE <= latest - INTERVAL 1 MINUTE
