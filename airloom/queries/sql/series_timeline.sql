SELECT estacion, row_number() OVER (PARTITION BY estacion ORDER BY ts, created_at, magnitud, y_real, y_pred) AS seq,
       magnitud, ts, y_real, y_pred, alerta
FROM anomaly_flags
WHERE ts >= TIMESTAMP '2026-03-25'
