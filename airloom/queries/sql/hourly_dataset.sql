SELECT a.*, intensidad_w, ocupacion_w, carga_w,
       hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month, year(ts)::INT AS year
FROM air_with_weather a
LEFT JOIN traffic_features f ON f.snapshot_ts = a.snapshot_ts AND f.estacion = a.estacion AND fecha = ts
WHERE a.snapshot_ts IN (SELECT snapshot_ts FROM stream_snapshot_ready WHERE ready)
  AND valor + vv + dv + t + hr + pb + p IS NOT NULL
