SELECT * EXCLUDE (trees), len(trees)::INT AS n_trees
FROM station_models
WHERE origin IN ('local', 'published')
QUALIFY row_number() OVER (PARTITION BY estacion, magnitud ORDER BY origin, saved_at DESC, model_id DESC) = 1
