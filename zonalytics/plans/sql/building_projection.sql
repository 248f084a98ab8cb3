-- Area and confidence of every building row.
SELECT area_in_meters AS area, confidence FROM buildings
