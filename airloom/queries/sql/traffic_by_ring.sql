SELECT estacion, ring_m, hour(fecha)::INT AS hour, count(DISTINCT idelem) AS n_sensors, count(*) AS n_readings,
       avg(intensidad) FILTER (intensidad >= 0) AS mean_intensidad,
       avg(ocupacion) FILTER (ocupacion >= 0) AS mean_ocupacion,
       avg(carga) FILTER (carga >= 0) AS mean_carga
FROM nearby_traffic
JOIN (VALUES (100), (200), (300)) rings (ring_m) ON dist_m <= ring_m
GROUP BY ALL
