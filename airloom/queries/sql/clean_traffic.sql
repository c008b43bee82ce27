SELECT r.row_id, snapshot_ts, site_id AS id, cod_cent, fecha, intensidad, ocupacion, carga,
       longitud, latitud, st_x, st_y
FROM traffic_rows r
LEFT JOIN site_entries ON network = 'traffic' AND site_id = idelem
