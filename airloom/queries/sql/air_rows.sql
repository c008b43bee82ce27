-- The clean air readings of the feed and, with a null snapshot_ts, of the archive.
SELECT snapshot_ts, r.row_id, estacion, magnitud, ts, valor,
       nombre AS nom_estacion, altitud, longitud, latitud, st_x, st_y
FROM all_readings r
LEFT JOIN site_entries ON network = 'air' AND site_id = estacion
WHERE source LIKE 'air%' AND is_valid AND is_current
