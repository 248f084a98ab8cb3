-- The ten most requested keys with their share.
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
),
t AS (
  SELECT *, coalesce(conf, '0.0') AS conf_text, coalesce(zona_b, 'Z2') AS zone_b_text, coalesce(bins, '5') AS bins_text,
         regexp_replace(coalesce(conf, '0.0'), '^\s+|\s+$', '', 'g') AS conf_trim,
         regexp_replace(coalesce(bins, '5'), '^\s+|\s+$', '', 'g') AS bins_trim
  FROM d WHERE decoded
),
n AS (
  SELECT *,
         CASE WHEN regexp_full_match(conf_trim, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(conf_trim AS DOUBLE) END AS conf_value,
         CASE WHEN regexp_full_match(bins_trim, '[+-]?[0-9]+') THEN try_cast(bins_trim AS INTEGER) END AS bins_value
  FROM t
),
p AS (
  SELECT *,
         tipo IS NOT NULL AND zona IS NOT NULL AND conf_value IS NOT NULL
           AND NOT (tipo = 'Q5' AND (bins_value IS NULL OR bins_value < 1)) AS valid,
         CASE WHEN tipo IS NULL OR zona IS NULL THEN NULL
              WHEN tipo = 'Q4' THEN 'compare:density:' || zona || ':' || zone_b_text || ':conf=' || conf_text
              WHEN tipo = 'Q5' THEN 'confidence_dist:' || zona || ':bins=' || bins_text
              ELSE lower(tipo) || ':' || zona || ':conf=' || conf_text END AS request_key
  FROM n
),
k AS (SELECT request_key, count(*) AS records FROM p WHERE request_key IS NOT NULL GROUP BY request_key)
SELECT (row_number() OVER (ORDER BY records DESC, request_key))::INTEGER AS rank, request_key, records::BIGINT AS records,
       (records / sum(records) OVER ())::DOUBLE AS share
FROM k ORDER BY records DESC, request_key LIMIT 10
