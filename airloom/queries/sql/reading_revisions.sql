SELECT estacion, magnitud, ts, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(*) AS n_snapshots,
       first(valor ORDER BY snapshot_ts) AS first_valor, last(valor ORDER BY snapshot_ts) AS last_valor,
       count(DISTINCT valor) AS n_values,
       floor((epoch_us(first_seen) - epoch_us(ts)) / 1e6)::BIGINT AS delay_seconds,
       first_seen > ts + INTERVAL 48 HOUR AS too_late
FROM (
    SELECT * FROM all_readings
    WHERE source = 'air_feed' AND is_valid
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, estacion, magnitud, ts ORDER BY row_id) = 1
)
GROUP BY estacion, magnitud, ts
