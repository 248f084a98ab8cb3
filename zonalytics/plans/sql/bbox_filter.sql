-- Buildings inside zone Z7's closed box, all columns unchanged.
SELECT b.* FROM buildings b, zones z
WHERE z.zone_id = 'Z7' AND NOT isnan(b.latitude) AND NOT isnan(b.longitude)
  AND b.latitude >= z.lat_min AND b.latitude <= z.lat_max AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max
