SELECT estacion, ts, model_id, y_real, y_pred
FROM model_predictions
JOIN station_models USING (estacion, magnitud, model_id)
WHERE snapshot_ts IS NULL AND magnitud = 12 AND saved_at <= ts AND origin IN ('local', 'published')
QUALIFY row_number() OVER (PARTITION BY estacion, ts ORDER BY origin, saved_at DESC, model_id DESC) = 1
