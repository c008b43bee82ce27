SELECT estacion, magnitud, ts, valor, vv, dv, t, hr, pb, p FROM usable_rows WHERE snapshot_ts IS NULL
