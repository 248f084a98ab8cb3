-- Members per zone with confidence >= k / 20, k = 0..20.
WITH b AS (SELECT row_number() OVER () AS b_id, * FROM buildings),
m AS (
  SELECT b.b_id, z.zone_id, b.latitude, b.longitude, b.area_in_meters AS area, b.confidence
  FROM b JOIN zones z
    ON b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude)
),
t AS (SELECT k::DOUBLE / 20 AS threshold FROM range(21) r(k))
SELECT z.zone_id, t.threshold,
       (SELECT count(*) FROM m WHERE m.zone_id = z.zone_id AND m.confidence >= t.threshold AND NOT isnan(m.confidence))::BIGINT AS count
FROM zones z CROSS JOIN t
