SELECT estacion, magnitud, ts,
       hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month, year(ts)::INT AS year,
       day_of_week, weekend, hour_sin, hour_cos, month_sin, month_cos, dow_sin, dow_cos
FROM derived_rows
WHERE snapshot_ts IS NULL
