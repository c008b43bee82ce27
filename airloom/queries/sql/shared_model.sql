SELECT model_id FROM active_models WHERE magnitud = 12 ORDER BY estacion LIMIT 1
