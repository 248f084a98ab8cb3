-- Q4 for every ordered pair of catalog zones at confidence 0.5; ties go to zone_b.
WITH b AS (SELECT row_number() OVER () AS b_id, * FROM buildings),
m AS (
  SELECT b.b_id, z.zone_id, b.latitude, b.longitude, b.area_in_meters AS area, b.confidence
  FROM b JOIN zones z
    ON b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude)
),
d AS (
  SELECT z.zone_id, (count(m.b_id) FILTER (WHERE m.confidence >= 0.5::DOUBLE AND NOT isnan(m.confidence)) / z.area_km2)::DOUBLE AS density
  FROM zones z LEFT JOIN m USING (zone_id) GROUP BY z.zone_id, z.area_km2
)
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, a.density AS density_a, b.density AS density_b,
       CASE WHEN a.density > b.density THEN a.zone_id ELSE b.zone_id END AS winner
FROM d a CROSS JOIN d b
