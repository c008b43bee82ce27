SELECT * FROM snapshot_predictions
QUALIFY row_number() OVER (PARTITION BY estacion, magnitud, ts ORDER BY created_at) = 1
