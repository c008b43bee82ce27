SELECT estacion, ts, valor AS label, features FROM input_vectors WHERE snapshot_ts IS NULL AND magnitud = 12
