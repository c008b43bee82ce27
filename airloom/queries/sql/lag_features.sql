SELECT estacion, magnitud, ts, valor, COLUMNS('_lag|_diff') FROM derived_rows WHERE snapshot_ts IS NULL
