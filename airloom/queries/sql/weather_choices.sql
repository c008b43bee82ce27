SELECT snapshot_ts, estacion, estacion_meteo, dist_m AS distance_to_meteo
FROM (SELECT DISTINCT snapshot_ts, estacion_meteo FROM weather_rows)
JOIN site_distances ON network = 'meteo' AND site_id = estacion_meteo
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, estacion ORDER BY dist_m, estacion_meteo) = 1
