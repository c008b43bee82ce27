SELECT estacion, coalesce(nombre, '') AS station_name,
       round_even(sqrt(avg(abs_error ** 2)) * 100, 0) / 100 AS rmse,
       round_even(avg(abs_error) * 100, 0) / 100 AS mae,
       count(*) FILTER (alerta) AS alerts, count(y_pred) AS predictions
FROM anomaly_flags
LEFT JOIN station_display USING (estacion)
GROUP BY estacion, nombre
