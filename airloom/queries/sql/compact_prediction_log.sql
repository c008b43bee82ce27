SELECT estacion, magnitud, ts, created_at, y_real, y_pred,
       count(*) OVER scored_hour AS n_logged, max(created_at) OVER scored_hour AS last_created_at
FROM anomaly_flags
WINDOW scored_hour AS (PARTITION BY estacion, magnitud, ts)
QUALIFY row_number() OVER (scored_hour ORDER BY created_at, y_pred, y_real) = 1
