-- First record per envelope id and how many decodable records carry it.
WITH raw AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, msg_value,
         coalesce(json_valid(msg_value) AND try(json_type(msg_value)) = 'OBJECT'
                  AND try(json_type(msg_value, '$.params')) = 'OBJECT', false) AS decoded
  FROM request_log
),
d AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, decoded,
         CASE WHEN decoded AND try(json_type(msg_value, '$.id')) = 'VARCHAR' THEN try(json_extract_string(msg_value, '$.id')) END AS request_id,
         CASE WHEN decoded AND try(json_type(msg_value, '$.timestamp')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN make_timestamp(trunc(try(json_extract(msg_value, '$.timestamp')::DOUBLE) * 1000000)::BIGINT) END AS ts,
         CASE WHEN decoded AND try(json_type(msg_value, '$.retry_count')) IN ('BIGINT', 'UBIGINT')
              THEN try_cast(try(json_extract(msg_value, '$.retry_count')) AS INTEGER) END AS retry_count,
         CASE WHEN decoded AND try(json_type(msg_value, '$.params.tipo')) = 'VARCHAR' THEN try(json_extract_string(msg_value, '$.params.tipo')) END AS tipo,
         CASE WHEN decoded AND try(json_type(msg_value, '$.params.zona')) = 'VARCHAR' THEN try(json_extract_string(msg_value, '$.params.zona')) END AS zona,
         CASE WHEN decoded AND try(json_type(msg_value, '$.params.conf')) = 'VARCHAR' THEN try(json_extract_string(msg_value, '$.params.conf')) END AS conf,
         CASE WHEN decoded AND try(json_type(msg_value, '$.params.zona_b')) = 'VARCHAR' THEN try(json_extract_string(msg_value, '$.params.zona_b')) END AS zona_b,
         CASE WHEN decoded AND try(json_type(msg_value, '$.params.bins')) = 'VARCHAR' THEN try(json_extract_string(msg_value, '$.params.bins')) END AS bins
  FROM raw
)
SELECT request_id, arg_min(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_offset, count(*)::BIGINT AS copies
FROM d WHERE decoded AND request_id IS NOT NULL GROUP BY request_id
