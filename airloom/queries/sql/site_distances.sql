-- From every placed air station to every placed weather station and traffic sensor.
SELECT air.site_id AS estacion, other.network, other.site_id,
       sqrt((air.st_x - other.st_x) ** 2 + (air.st_y - other.st_y) ** 2) AS dist_m
FROM site_entries air
JOIN site_entries other ON air.network = 'air' AND other.network <> 'air'
WHERE dist_m IS NOT NULL
