-- Distinct building rows occurring at least twice, with their copies.
SELECT latitude, longitude, area_in_meters, confidence, geometry, full_plus_code, count(*)::BIGINT AS copies
FROM buildings
GROUP BY ALL
HAVING count(*) >= 2
