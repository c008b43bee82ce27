SELECT estacion, magnitud, ts + INTERVAL 1 HOUR AS gap_start, next_ts - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', ts, next_ts) - 1 AS n_hours
FROM (SELECT *, lead(ts) OVER (PARTITION BY estacion, magnitud ORDER BY ts) AS next_ts FROM dedup_readings)
WHERE n_hours > 0
