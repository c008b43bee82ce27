SELECT DISTINCT estacion, nom_estacion, st_x, st_y, estacion_meteo, distance_to_meteo
FROM air_with_weather
WHERE snapshot_ts IS NULL AND estacion_meteo IS NOT NULL
