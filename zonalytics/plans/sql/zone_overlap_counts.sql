-- Buildings lying in two zones at once, per unordered zone pair (zone_a < zone_b).
WITH b AS (SELECT row_number() OVER () AS b_id, * FROM buildings),
m AS (
  SELECT b.b_id, z.zone_id, b.latitude, b.longitude, b.area_in_meters AS area, b.confidence
  FROM b JOIN zones z
    ON b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude)
)
SELECT a.zone_id AS zone_a, c.zone_id AS zone_b, count(*)::BIGINT AS buildings
FROM m a JOIN m c ON a.b_id = c.b_id AND a.zone_id < c.zone_id
GROUP BY a.zone_id, c.zone_id
