WITH parsed AS (
    SELECT row_id, snapshot_ts, idelem,
           CASE WHEN regexp_full_match(fecha_hora, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d')
                THEN try_strptime(fecha_hora, '%d/%m/%Y %H:%M:%S') END AS header_time,
           [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN [intensidad, ocupacion, carga]] AS numbers
    FROM traffic_feed
)
SELECT row_id, snapshot_ts, idelem,
       CASE WHEN year(header_time) BETWEEN 1900 AND 2200 THEN date_trunc('hour', header_time) END AS fecha,
       numbers[1] AS intensidad, numbers[2] AS ocupacion, numbers[3] AS carga
FROM parsed
