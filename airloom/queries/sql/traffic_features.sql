SELECT snapshot_ts, estacion, fecha,
       coalesce(sum(intensidad * weight), 0) AS intensidad_w,
       coalesce(sum(ocupacion * weight), 0) AS ocupacion_w,
       coalesce(sum(carga * weight), 0) AS carga_w,
       count(*) AS n_readings
FROM nearby_traffic
GROUP BY ALL
