SELECT a.*, c.estacion_meteo, distance_to_meteo, vv, dv, t, hr, pb, p, altitud_meteo, nom_estacion_meteo
FROM air_rows a
LEFT JOIN weather_choices c ON c.snapshot_ts IS NOT DISTINCT FROM a.snapshot_ts AND c.estacion = a.estacion
LEFT JOIN weather_rows w
    ON w.snapshot_ts IS NOT DISTINCT FROM a.snapshot_ts AND w.estacion_meteo = c.estacion_meteo AND w.ts = a.ts
