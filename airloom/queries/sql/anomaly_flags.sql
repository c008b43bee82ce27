SELECT *, abs(y_real - y_pred) AS abs_error, avg(abs_error) OVER (PARTITION BY estacion) AS mean_error,
       coalesce(abs_error > 2 * mean_error, false) AS alerta
FROM (
    SELECT estacion, magnitud, ts, created_at,
           CASE WHEN isfinite(y_real) THEN y_real END AS y_real,
           CASE WHEN isfinite(y_pred) THEN y_pred END AS y_pred
    FROM prediction_log
)
