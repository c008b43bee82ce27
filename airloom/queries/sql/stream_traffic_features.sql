SELECT estacion, fecha, count(*) AS n_sensors,
       coalesce(sum(intensidad * weight), 0) AS intensidad_w,
       coalesce(sum(ocupacion * weight), 0) AS ocupacion_w,
       coalesce(sum(carga * weight), 0) AS carga_w
FROM (
    SELECT * FROM nearby_traffic
    WHERE fecha >= snapshot_ts - INTERVAL 48 HOUR
    QUALIFY row_number() OVER (PARTITION BY estacion, idelem, fecha ORDER BY snapshot_ts, row_id) = 1
)
GROUP BY ALL
