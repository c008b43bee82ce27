SELECT estacion, magnitud, ts, valor, COLUMNS('_roll|_std') FROM derived_rows WHERE snapshot_ts IS NULL
