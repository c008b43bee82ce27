SELECT estacion, magnitud, ts, valor, snapshot_ts
FROM clean_air
QUALIFY row_number() OVER (PARTITION BY estacion, magnitud, ts ORDER BY snapshot_ts, row_id) = 1
