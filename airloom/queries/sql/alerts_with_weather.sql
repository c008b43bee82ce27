SELECT a.*, row_id IS NOT NULL AS in_history, valor, estacion_meteo, vv, dv, t, hr, pb, p
FROM (
    SELECT estacion, magnitud, ts, count(*) AS n_alerts, max(abs_error) AS peak_error
    FROM anomaly_flags
    WHERE alerta
    GROUP BY ALL
) a
LEFT JOIN historical_dataset USING (estacion, magnitud, ts)
QUALIFY row_number() OVER (PARTITION BY estacion, magnitud, ts ORDER BY row_id) = 1
