SELECT estacion, magnitud, model_id, origin, saved_at, rmse, n_trees, origin = 'published' AS fetched
FROM active_models
