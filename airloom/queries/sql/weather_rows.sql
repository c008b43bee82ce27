-- The clean weather of the feed and, with a null snapshot_ts, of the archive.
SELECT snapshot_ts, estacion AS estacion_meteo, ts,
       arg_min(valor, r.row_id) FILTER (magnitud = 81) AS vv,
       arg_min(valor, r.row_id) FILTER (magnitud = 82) AS dv,
       arg_min(valor, r.row_id) FILTER (magnitud = 83) AS t,
       arg_min(valor, r.row_id) FILTER (magnitud = 86) AS hr,
       arg_min(valor, r.row_id) FILTER (magnitud = 87) AS pb,
       arg_min(valor, r.row_id) FILTER (magnitud = 89) AS p,
       nombre AS nom_estacion_meteo, altitud AS altitud_meteo, longitud AS lon_meteo, latitud AS lat_meteo,
       st_x AS st_x_meteo, st_y AS st_y_meteo
FROM all_readings r
JOIN site_entries ON network = 'meteo' AND site_id = estacion AND capable
WHERE source LIKE 'weather%' AND is_valid AND is_current AND valor IS NOT NULL
  AND magnitud IN (81, 82, 83, 86, 87, 89)
GROUP BY ALL
