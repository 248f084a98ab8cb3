-- Mean and total area (null/NaN areas skipped) and count per zone at confidence >= 0.5.
WITH b AS (SELECT row_number() OVER () AS b_id, * FROM buildings),
m AS (
  SELECT b.b_id, z.zone_id, b.latitude, b.longitude, b.area_in_meters AS area, b.confidence
  FROM b JOIN zones z
    ON b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude)
),
p AS (SELECT * FROM m WHERE confidence >= 0.5::DOUBLE AND NOT isnan(confidence))
SELECT z.zone_id,
       coalesce(sum(p.area) FILTER (WHERE p.area IS NOT NULL AND NOT isnan(p.area))
                / nullif(count(p.area) FILTER (WHERE NOT isnan(p.area)), 0), 0)::DOUBLE AS avg_area,
       coalesce(sum(p.area) FILTER (WHERE p.area IS NOT NULL AND NOT isnan(p.area)), 0)::DOUBLE AS total_area,
       count(p.b_id)::BIGINT AS n
FROM zones z LEFT JOIN p USING (zone_id)
GROUP BY z.zone_id
