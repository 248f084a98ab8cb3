-- Members per zone, members also in another zone, and usable buildings outside every zone.
WITH b AS (SELECT row_number() OVER () AS b_id, * FROM buildings),
m AS (
  SELECT b.b_id, z.zone_id, b.latitude, b.longitude, b.area_in_meters AS area, b.confidence
  FROM b JOIN zones z
    ON b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude)
),
n AS (SELECT b_id, count(*) AS zones FROM m GROUP BY b_id)
SELECT z.zone_id, count(m.b_id)::BIGINT AS members, count(m.b_id) FILTER (WHERE n.zones > 1)::BIGINT AS shared
FROM zones z LEFT JOIN m USING (zone_id) LEFT JOIN n USING (b_id)
GROUP BY z.zone_id
UNION ALL
SELECT NULL, count(*)::BIGINT, 0::BIGINT
FROM b
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND b_id NOT IN (SELECT b_id FROM m)
