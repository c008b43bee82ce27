SELECT estacion, magnitud, ts, created_at, abs_error,
       avg(abs_error) OVER (PARTITION BY estacion ORDER BY created_at) AS mean_so_far
FROM anomaly_flags
QUALIFY abs_error > 2 * mean_so_far
