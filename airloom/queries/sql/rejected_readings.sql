SELECT row_id, hora, estacion, magnitud, ts, raw_value, validacion AS raw_flag,
       CASE WHEN estacion IS NULL OR magnitud IS NULL THEN 'no_key'
            WHEN ts IS NULL THEN 'bad_date'
            WHEN NOT is_valid THEN 'not_valid'
            WHEN row_id > min(row_id) FILTER (is_valid) OVER (PARTITION BY estacion, magnitud, ts) THEN 'repeated'
            WHEN valor IS NULL THEN 'not_number'
            WHEN valor < 0 THEN 'negative' END AS reason
FROM all_readings
WHERE source = 'air_archive'
QUALIFY reason IS NOT NULL
