SELECT ts, count(DISTINCT estacion) AS n_stations, count(DISTINCT estacion) FILTER (alerta) AS n_alerting,
       n_alerting / n_stations AS alert_share,
       first(estacion ORDER BY abs_error DESC, estacion) FILTER (abs_error IS NOT NULL) AS worst_estacion,
       max(abs_error) AS worst_error
FROM anomaly_flags
GROUP BY ts
