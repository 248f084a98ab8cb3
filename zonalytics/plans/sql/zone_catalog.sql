-- The catalog with a validity flag: usable numbers, ordered bounds, positive area.
SELECT *, coalesce(lat_min IS NOT NULL AND lat_max IS NOT NULL AND lon_min IS NOT NULL AND lon_max IS NOT NULL
                   AND area_km2 IS NOT NULL AND NOT isnan(lat_min) AND NOT isnan(lat_max) AND NOT isnan(lon_min)
                   AND NOT isnan(lon_max) AND NOT isnan(area_km2) AND lat_min <= lat_max AND lon_min <= lon_max
                   AND area_km2 > 0, false) AS valid
FROM zones
