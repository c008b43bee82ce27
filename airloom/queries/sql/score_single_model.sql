SELECT estacion, shared.model_id AS shared_model_id, count(*) AS n_rows,
       sqrt(avg((shared.y_real - shared.y_pred) ** 2)) AS shared_rmse,
       sqrt(avg((own.y_real - own.y_pred) ** 2)) AS own_rmse
FROM model_predictions shared
LEFT JOIN score_station_models own USING (estacion, magnitud, ts)
WHERE snapshot_ts IS NULL AND shared.model_id IN (SELECT model_id FROM shared_model)
GROUP BY ALL
