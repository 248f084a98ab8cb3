-- Buildings per catalog zone with confidence >= 0.5 (null and NaN never pass).
WITH b AS (SELECT row_number() OVER () AS b_id, * FROM buildings),
m AS (
  SELECT b.b_id, z.zone_id, b.latitude, b.longitude, b.area_in_meters AS area, b.confidence
  FROM b JOIN zones z
    ON b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude)
)
SELECT z.zone_id,
       count(m.b_id) FILTER (WHERE m.confidence >= 0.5::DOUBLE AND NOT isnan(m.confidence))::BIGINT AS count
FROM zones z LEFT JOIN m USING (zone_id)
GROUP BY z.zone_id
