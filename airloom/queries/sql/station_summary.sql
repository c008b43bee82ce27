SELECT estacion, count(*) AS n_rows, count(*) FILTER (alerta) AS alerts, max(ts) AS last_ts,
       strftime(last_ts, '%H:%M %d/%m') AS last_label
FROM anomaly_flags
GROUP BY estacion
