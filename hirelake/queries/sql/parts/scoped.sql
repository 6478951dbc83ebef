SELECT 'GLOBAL' AS scope, * FROM $x
UNION ALL
SELECT location_country, * FROM $x WHERE location_country IS NOT NULL
