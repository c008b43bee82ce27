SELECT estacion, magnitud, ts, snapshot_ts AS created_at, y_real, y_pred, model_id
FROM model_predictions
JOIN active_models USING (estacion, magnitud, model_id)
WHERE snapshot_ts IS NOT NULL AND magnitud = 12
