-- Five equal-width confidence buckets on [0, 1] per occupied zone; edge i = i * (1.0 / 5), last edge 1.0.
WITH b AS (SELECT row_number() OVER () AS b_id, * FROM buildings),
m AS (
  SELECT b.b_id, z.zone_id, b.latitude, b.longitude, b.area_in_meters AS area, b.confidence
  FROM b JOIN zones z
    ON b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude)
),
occupied AS (SELECT DISTINCT zone_id FROM m),
e AS (
  SELECT i AS bucket,
         i * (1.0::DOUBLE / 5) AS lo,
         CASE WHEN i + 1 = 5 THEN 1.0::DOUBLE ELSE (i + 1) * (1.0::DOUBLE / 5) END AS hi
  FROM range(5) t(i)
)
SELECT o.zone_id, e.bucket::INTEGER AS bucket, e.lo AS min, e.hi AS max,
       (SELECT count(*) FROM m WHERE m.zone_id = o.zone_id AND m.confidence IS NOT NULL AND NOT isnan(m.confidence)
          AND m.confidence >= e.lo AND (m.confidence < e.hi OR (e.bucket = 4 AND m.confidence <= 1.0::DOUBLE)))::BIGINT AS count
FROM occupied o CROSS JOIN e
