SELECT estacion, magnitud, model_id, rmse AS stored_rmse, count(y_real - y_pred) AS n_hours,
       sqrt(avg((y_real - y_pred) ** 2)) AS recent_rmse,
       CASE WHEN isfinite(rmse) AND rmse > 0 THEN recent_rmse / rmse END AS drift_ratio
FROM active_models
LEFT JOIN (SELECT * FROM compact_prediction_log WHERE ts >= TIMESTAMP '2026-03-25') USING (estacion, magnitud)
GROUP BY estacion, magnitud, model_id, rmse
