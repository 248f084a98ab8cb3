-- Zoned measures, one row per membership.
WITH b AS (SELECT row_number() OVER () AS b_id, * FROM buildings),
m AS (
  SELECT b.b_id, z.zone_id, b.area_in_meters AS area, b.confidence
  FROM b JOIN zones z
    ON b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude)
)
SELECT zone_id, area, confidence FROM m
