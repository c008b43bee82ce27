SELECT * EXCLUDE (snapshot_ts),
       hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month, year(ts)::INT AS year
FROM air_with_weather
WHERE snapshot_ts IS NULL AND ts >= TIMESTAMP '2025-10-01'
