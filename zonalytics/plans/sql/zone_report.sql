-- Per catalog zone: Q1, Q2 and Q3 at confidence 0.5 and the five-bucket Q5 list.
WITH b AS (SELECT row_number() OVER () AS b_id, * FROM buildings),
m AS (
  SELECT b.b_id, z.zone_id, b.area_in_meters AS area, b.confidence
  FROM b JOIN zones z
    ON b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude)
),
p AS (SELECT * FROM m WHERE confidence >= 0.5::DOUBLE AND NOT isnan(confidence)),
s AS (
  SELECT z.zone_id, z.area_km2, count(p.b_id) AS c,
         sum(p.area) FILTER (WHERE p.area IS NOT NULL AND NOT isnan(p.area)) AS area_sum,
         count(p.area) FILTER (WHERE NOT isnan(p.area)) AS area_n
  FROM zones z LEFT JOIN p USING (zone_id) GROUP BY z.zone_id, z.area_km2
),
e AS (
  SELECT i AS bucket, i * (1.0::DOUBLE / 5) AS lo, CASE WHEN i = 4 THEN 1.0::DOUBLE ELSE (i + 1) * (1.0::DOUBLE / 5) END AS hi
  FROM range(5) t(i)
),
h AS (
  SELECT o.zone_id,
         list({'bucket': e.bucket::INTEGER, 'min': e.lo, 'max': e.hi,
               'count': (SELECT count(*) FROM m WHERE m.zone_id = o.zone_id AND m.confidence IS NOT NULL AND NOT isnan(m.confidence)
                           AND m.confidence >= e.lo AND (m.confidence < e.hi OR (e.bucket = 4 AND m.confidence <= 1.0::DOUBLE)))::BIGINT}
              ORDER BY e.bucket) AS distribution
  FROM (SELECT DISTINCT zone_id FROM m) o CROSS JOIN e GROUP BY o.zone_id
)
SELECT s.zone_id, s.c::BIGINT AS count, coalesce(s.area_sum / nullif(s.area_n, 0), 0)::DOUBLE AS avg_area,
       coalesce(s.area_sum, 0)::DOUBLE AS total_area, s.c::BIGINT AS n, (s.c / s.area_km2)::DOUBLE AS density,
       coalesce(h.distribution, []) AS distribution
FROM s LEFT JOIN h USING (zone_id)
