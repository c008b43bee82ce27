SELECT estacion, magnitud, ts, model_id, y_real, y_pred
FROM model_predictions
JOIN active_models USING (estacion, magnitud, model_id)
WHERE snapshot_ts IS NULL
