SELECT row_id, hora, estacion, magnitud, ts, valor, validacion FROM all_readings WHERE source = 'air_archive'
