-- Typed measures of every building row, flagged usable when both coordinates are present and not NaN.
SELECT latitude, longitude, area_in_meters AS area, confidence,
       coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude), false) AS usable
FROM buildings
