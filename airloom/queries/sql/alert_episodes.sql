WITH alert_hours AS (
    SELECT estacion, ts, max(abs_error) AS peak_error,
           coalesce(ts - lag(ts) OVER (PARTITION BY estacion ORDER BY ts) > INTERVAL 1 HOUR, true) AS opens
    FROM anomaly_flags
    WHERE alerta
    GROUP BY estacion, ts
)
SELECT estacion, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours, max(peak_error) AS peak_error
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY estacion ORDER BY ts) AS episode FROM alert_hours)
GROUP BY estacion, episode
