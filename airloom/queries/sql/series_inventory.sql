SELECT estacion, magnitud, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS n_hours,
       count(model_id) > 0 AS has_model
FROM all_readings
LEFT JOIN active_models USING (estacion, magnitud)
WHERE source = 'air_archive' AND is_valid
GROUP BY ALL
