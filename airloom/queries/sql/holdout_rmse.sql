SELECT model_id, estacion, origin, model_id IN (SELECT model_id FROM active_models) AS is_active,
       count(*) AS n_test, sqrt(avg((y_real - y_pred) ** 2)) AS rmse,
       sqrt(avg((y_real - valor_lag1) ** 2)) AS persistence_rmse
FROM model_predictions
JOIN station_models USING (estacion, magnitud, model_id)
JOIN build_features USING (estacion, magnitud, ts)
JOIN chronological_split USING (estacion, ts)
WHERE snapshot_ts IS NULL AND magnitud = 12 AND subset = 'test'
GROUP BY model_id, estacion, origin
