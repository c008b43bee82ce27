SELECT estacion, n_days, count(*) FILTER (inside) AS n_rows,
       CASE WHEN n_rows = 0 THEN 0 ELSE sqrt(avg(abs_error ** 2) FILTER (inside)) END AS rmse,
       CASE WHEN n_rows = 0 THEN 0 ELSE avg(abs_error) FILTER (inside) END AS mae,
       count(*) FILTER (inside AND alerta) AS alerts,
       CASE WHEN alerts = 0 THEN 'fine' WHEN rmse > 10 THEN 'severe' ELSE 'warning' END AS status
FROM (
    SELECT *, ts >= TIMESTAMP '2026-04-01' - to_days(n_days) AS inside
    FROM (SELECT *, unnest(range(1, 31))::INT AS n_days FROM anomaly_flags)
)
GROUP BY estacion, n_days
