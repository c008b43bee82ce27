SELECT estacion, magnitud, model_id, saved_at, rmse, len(trees)::INT AS n_trees, len(flatten(trees)) AS n_nodes,
       count(*) OVER (PARTITION BY estacion, magnitud) - 1 AS n_replaced
FROM station_models
WHERE origin = 'local'
QUALIFY row_number() OVER (PARTITION BY estacion, magnitud ORDER BY saved_at DESC, model_id DESC) = 1
