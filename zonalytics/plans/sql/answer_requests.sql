-- Every request with a type and zone answered from the buildings.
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
), m AS (
  SELECT z.zone_id, b.area_in_meters AS area, b.confidence
  FROM buildings b JOIN zones z
    ON b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude)
),
q AS (SELECT * FROM p WHERE tipo IS NOT NULL AND zona IS NOT NULL),
s AS (
  SELECT q.*,
         (SELECT count(*) FROM m WHERE m.zone_id = q.zona AND m.confidence >= q.conf_value AND NOT isnan(m.confidence)) AS c_a,
         (SELECT sum(m.area) FROM m WHERE m.zone_id = q.zona AND m.confidence >= q.conf_value AND NOT isnan(m.confidence)
            AND m.area IS NOT NULL AND NOT isnan(m.area)) AS area_sum,
         (SELECT count(m.area) FROM m WHERE m.zone_id = q.zona AND m.confidence >= q.conf_value AND NOT isnan(m.confidence)
            AND NOT isnan(m.area)) AS area_n,
         (SELECT count(*) FROM m WHERE m.zone_id = q.zone_b_text AND m.confidence >= q.conf_value AND NOT isnan(m.confidence)) AS c_b,
         coalesce((SELECT area_km2 FROM zones z WHERE z.zone_id = q.zona), 1.0) AS km_a,
         coalesce((SELECT area_km2 FROM zones z WHERE z.zone_id = q.zone_b_text), 1.0) AS km_b,
         (SELECT count(*) FROM m WHERE m.zone_id = q.zona) AS members
  FROM q
),
h AS (
  SELECT s.kafka_partition, s.kafka_offset,
         list({'bucket': r.i::INTEGER,
               'min': r.i * (1.0::DOUBLE / s.bins_value),
               'max': CASE WHEN r.i + 1 = s.bins_value THEN 1.0::DOUBLE ELSE (r.i + 1) * (1.0::DOUBLE / s.bins_value) END,
               'count': (SELECT count(*) FROM m WHERE m.zone_id = s.zona AND m.confidence IS NOT NULL AND NOT isnan(m.confidence)
                           AND m.confidence >= r.i * (1.0::DOUBLE / s.bins_value)
                           AND (m.confidence < CASE WHEN r.i + 1 = s.bins_value THEN 1.0::DOUBLE ELSE (r.i + 1) * (1.0::DOUBLE / s.bins_value) END
                                OR (r.i + 1 = s.bins_value AND m.confidence <= 1.0::DOUBLE)))::BIGINT}
              ORDER BY r.i) AS distribution
  FROM s, range(0, 1000) r(i)
  WHERE s.valid AND s.tipo = 'Q5' AND s.members > 0 AND r.i < s.bins_value
  GROUP BY s.kafka_partition, s.kafka_offset
)
SELECT s.kafka_partition, s.kafka_offset, s.request_id, s.request_key, NOT s.valid AS failed,
       CASE WHEN s.valid AND s.tipo = 'Q1' THEN s.c_a::BIGINT END AS count,
       CASE WHEN s.valid AND s.tipo = 'Q2' THEN coalesce(s.area_sum / nullif(s.area_n, 0), 0)::DOUBLE END AS avg_area,
       CASE WHEN s.valid AND s.tipo = 'Q2' THEN coalesce(s.area_sum, 0)::DOUBLE END AS total_area,
       CASE WHEN s.valid AND s.tipo = 'Q2' THEN s.c_a::BIGINT END AS n,
       CASE WHEN s.valid AND s.tipo = 'Q3' THEN (s.c_a / s.km_a)::DOUBLE END AS density,
       CASE WHEN s.valid AND s.tipo = 'Q4' THEN (s.c_a / s.km_a)::DOUBLE END AS density_a,
       CASE WHEN s.valid AND s.tipo = 'Q4' THEN (s.c_b / s.km_b)::DOUBLE END AS density_b,
       CASE WHEN s.valid AND s.tipo = 'Q4' THEN CASE WHEN s.c_a / s.km_a > s.c_b / s.km_b THEN s.zona ELSE s.zone_b_text END END AS winner,
       CASE WHEN s.valid AND s.tipo = 'Q5' THEN coalesce(h.distribution, []) END AS distribution,
       CASE WHEN s.valid AND s.tipo NOT IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') THEN 'tipo desconocido' END AS error
FROM s LEFT JOIN h USING (kafka_partition, kafka_offset)
